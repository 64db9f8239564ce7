"""Similarity digests of texts: improbable byte windows in chained Bloom filters."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, mix, slices, strings, table, utf8
from shoplens.session import shared_dir

WINDOW = 32
CLASSES = 1024
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
#: A window is selected if it is the rarest of its surroundings this often.
LEAST_VOTES = 16

#: What a byte's k-th occurrence in a window adds to the sum of c * log2(c) over the window's byte counts c, as whole numbers.
_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 20)).astype(np.int64)
GAINS = np.diff(_TERMS, prepend=0)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy class of the window of bytes that starts at each place of ``data``, from 0 to ``CLASSES`` - 1."""
    before, after = (np.ones(len(data), np.uint8) for _ in range(2))
    for lag in range(1, min(WINDOW, len(data))):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    entered, left = np.cumsum(GAINS[before]), np.cumsum(GAINS[after])
    total = entered[WINDOW - 1:].copy()
    total[1:] -= left[:max(0, len(total) - 1)]
    top = _TERMS[WINDOW]
    return ((top - total) * (CLASSES - 1) // top).astype(np.int32)


def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which places have a whole window within their row."""
    ok = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= WINDOW
    np.add.at(ok, offsets[:-1][long], 1)
    np.add.at(ok, offsets[1:][long] - WINDOW + 1, -1)
    return np.cumsum(ok[:-1]) > 0


def rarity(docs: DataFrame) -> np.ndarray:
    """How many classes are rarer than each entropy class among the windows of all texts."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        classes = entropy_classes(data)[_starts(data, offsets)[:max(0, len(data) - WINDOW + 1)]]
        counts = np.bincount(classes, minlength=CLASSES)
        return pa.RecordBatch.from_pydict({"class": pa.array(np.arange(CLASSES), pa.int32()), "windows": pa.array(counts, pa.int64())})

    counts = np.zeros(CLASSES, np.int64)
    for row in map_text(docs.select("text"), count, "class int, windows long").groupBy("class").agg(F.sum("windows").alias("windows")).collect():
        counts[row["class"]] = row["windows"]
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.int64)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """For each text its chained filters, a row of bytes each, with the number of features in front.

    Of each ``WINDOW`` neighbouring windows the rarest by entropy gets a vote, the leftmost of equals;
    windows with ``LEAST_VOTES`` are the text's features. A text shorter than a window is one feature.
    """
    raw = [x if len(x) >= WINDOW else x.ljust(WINDOW, b"\0") if x else b"" for x in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    offsets = np.append(0, np.cumsum([len(x) for x in raw]))
    if not len(data):
        return [np.zeros((0, FILTER_BITS // 8 + 1), np.uint8) for _ in texts]
    none = np.int64(1) << 62
    key = np.full(len(data) + 2 * WINDOW, none)
    windows = np.flatnonzero(_starts(data, offsets))
    key[windows + WINDOW - 1] = (ranks[entropy_classes(data)[windows]] << 40) | windows
    width = 1
    while width < WINDOW:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    votes = np.bincount(key[key < none] & ((1 << 40) - 1), minlength=len(data))
    chosen = np.flatnonzero(votes >= LEAST_VOTES)
    owner = np.searchsorted(offsets, chosen, side="right") - 1
    words = np.ascontiguousarray(data[chosen[:, None] + np.arange(WINDOW)]).view(np.uint64)
    value = np.zeros(len(chosen), np.uint64)
    for column in words.T:
        value = mix(value * np.uint64(3) + column)
    # The same feature counts once, in the order of its first place.
    _, once = np.unique(np.stack([owner.astype(np.uint64), value]), axis=1, return_index=True) if len(value) else (0, np.zeros(0, int))
    once.sort()
    owner, value = owner[once], value[once]
    per_text = np.bincount(owner, minlength=len(texts))
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    n_filters = -(-per_text // FILTER_FEATURES)
    row = (np.cumsum(n_filters) - n_filters)[owner] + number // FILTER_FEATURES
    bits = np.zeros((n_filters.sum(), FILTER_BITS), np.uint8)
    for k in range(HASHES):
        bits[row, (value >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = 1
    sizes = np.bincount(row, minlength=len(bits)).astype(np.uint8)
    filters = np.concatenate([sizes[:, None], np.packbits(bits, axis=1)], axis=1)
    return np.split(filters, np.cumsum(n_filters)[:-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter digest counts with its best partner, by its number of features. The
    bits that two filters share are set against what chance gives and what full containment would.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if np.array_equal(a, b):
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    x, y = (np.unpackbits(d[:, 1:], axis=1).astype(np.float32) for d in (a, b))
    n, m = a[:, :1].astype(float), b[:, 0].astype(float)
    most = np.minimum(x.sum(1)[:, None], y.sum(1))
    chance = x.sum(1)[:, None] * y.sum(1) / FILTER_BITS
    floor = chance + 0.25 * (most - chance)
    score = np.clip((x @ y.T - floor) / np.maximum(most - floor, 1e-6), 0, 1)
    # A filter with few features is easily contained by chance, so fewer features on one side weigh less.
    score *= np.minimum(1, 2 * np.minimum(n, m) / np.maximum(n, m))
    return float(np.average(score.max(1), weights=n[:, 0]))


def written(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(pairs: list[tuple], ranks: np.ndarray, id_type: pa.DataType, edges: list[tuple] = ()) -> pa.RecordBatch:
    """Rows for (doc_id, text, next text), then ``edges`` as (doc_id, text, place)."""
    edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for _, text, after in pairs]
    # Neighbouring pairs share texts, so each is digested once.
    order = {text: None for _, text, after in pairs for text in (text, after)} | dict.fromkeys(edited)
    raw = [x.encode(errors="replace") for x in order]
    order = dict(zip(order, digests(raw, ranks)))
    rows = [(doc, text, edit, order[text], order[edit], order[after]) for (doc, text, after), edit in zip(pairs, edited)]
    blank = [None] * len(edges)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([r[0] for r in rows] + [e[0] for e in edges], id_type),
        "n_chars": pa.array([len(r[1]) for r in rows] + blank, pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(r[2].encode(errors="replace")).hexdigest() for r in rows] + blank, pa.string()),
        "fingerprint": pa.array([written(r[3]) for r in rows] + blank, pa.string()),
        "edited_fingerprint": pa.array([written(r[4]) for r in rows] + blank, pa.string()),
        "near_edited": pa.array([likeness(r[3], r[4]) for r in rows] + blank, pa.float64()),
        "near_next": pa.array([likeness(r[3], r[5]) for r in rows] + blank, pa.float64()),
        "place": pa.array([None] * len(rows) + [e[2] for e in edges], pa.int64()),
        "text": pa.array([None] * len(rows) + [e[1] for e in edges], pa.string())})


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Digest each text of ``docs`` (doc_id, text), an edited form of it, and compare both with it and the next text.

    The next row is the one with the next smaller doc_id, after the last one the first. The edited form
    has its last third (whole code points, rounded down) replaced by the start of the next text. Rows are
    dealt in ranges of doc_id, so neighbours meet in one task; only the first and last row of each range,
    two for a partition, are paired afterwards. Rarity is counted over all texts.

    A null text counts as empty: it has an empty digest, which is like another empty one only. Rows that
    share a doc_id keep an arbitrary order among them; a single row is its own next one; an empty table
    gives no rows. Rows without a doc_id come last.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    ranks = rarity(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_place = None, TaskContext.get().partitionId() * 2
        for batch in slices(batches):
            rows = list(zip(batch.column("doc_id").to_pylist(), strings(batch.column("text"))))
            edges = [] if last else [(*rows[0], first_place)]
            rows = [last, *rows] if last else rows
            last = rows[-1]
            yield _compared([(*row, after) for row, (_, after) in zip(rows, rows[1:])], ranks, batch.schema.field("doc_id").type, edges)
        if last:
            yield _compared([], ranks, batch.schema.field("doc_id").type, [(*last, first_place + 1)])

    dealt = docs.repartitionByRange(F.col("doc_id").desc()).sortWithinPartitions(F.col("doc_id").desc())
    inner = dealt.mapInArrow(run, f"doc_id {kind}, {_RESULT}, place long, text string").checkpoint()

    edges = inner.where("place is not null").select("doc_id", "text", "place")
    order = Window.orderBy("place")  # two places for each partition, without texts
    places = edges.select("place").withColumns({"after": F.lead("place").over(order), "first": F.first("place").over(order)})
    ends = places.where("place % 2 = 1").select("place", F.coalesce("after", "first").alias("after"))
    pairs = ends.join(edges, "place").join(edges.select(F.col("place").alias("after"), F.col("text").alias("after_text")), "after")

    def finish(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch.column("doc_id").to_pylist(), strings(batch.column("text")), strings(batch.column("after_text")))
        return _compared(list(rows), ranks, batch.schema.field("doc_id").type).drop_columns(["place", "text"])

    outer = map_text(pairs.select("doc_id", "text", "after_text"), finish, f"doc_id {kind}, {_RESULT}")
    return inner.where("place is null").drop("place", "text").union(outer)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document and of its edited form."""
    return fingerprint_neighbours(table(spark, folder, "documents"))
