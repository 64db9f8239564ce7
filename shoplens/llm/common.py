"""Helpers of the corpus operators: table reading and Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the offset of each row in it; null is empty."""
    column = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def strings(column: pa.Array) -> list[str]:
    return pc.fill_null(column, "").to_pylist()


def map_text(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
             column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to bounded slices of the rows, wherever Spark has put them."""
    return df.mapInArrow(lambda batches: map(function, slices(batches, column, limit)), schema)


def change_texts(docs: DataFrame, function: Callable[[list[str]], list[str]]) -> DataFrame:
    """``docs`` with new texts, and ``n_chars`` to match if there is such a column; other columns stay. Null texts become empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = function(strings(batch.column("text")))
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        if (at := batch.schema.get_field_index("n_chars")) >= 0:
            batch = batch.set_column(at, "n_chars", pa.array(map(len, texts), batch.schema.field(at).type))
        return batch

    return map_text(docs, run, docs.schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int = 16 << 20) -> Iterator[pa.Table]:
    """Tables of about ``limit`` bytes that hold every row of their keys; the batches come sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < limit:
            continue
        last = batch.column(key)[batch.num_rows - 1]
        if held[0].column(key)[0] == last:
            continue
        rows = pa.Table.from_batches(held)
        keep = pc.index(rows.column(key), last).as_py()
        yield rows.slice(0, keep)
        held = rows.slice(keep).combine_chunks().to_batches()
        size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word and the row it lies in; words are runs of bytes that ``is_word`` marks.

    ``is_word`` has an entry for each of the 256 byte values. Words end with their row.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    closes[first[1:] - 1] |= inside[first[1:] - 1]
    ends = np.flatnonzero(closes) + 1
    length = ends - starts
    # A word's hash sums a random value per byte, multiplied by a power of an odd number per place.
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    powers = np.full(int(length.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    terms = values[data[np.repeat(starts, length) + place]] * powers[place]
    sums = np.add.reduceat(terms, np.cumsum(length) - length) if len(length) else np.zeros(0, np.uint64)
    return mix(sums + length.astype(np.uint64)), np.searchsorted(offsets, starts, side="right") - 1
