"""Removal of byte strings that an earlier document already has, by suffix ranks at content-defined sample places.

Two equal strings of ``LENGTH`` bytes hold sample places at the same offsets, as with the places of a
difference cover, but the sample follows the content: a place is in it if its ``GRAM`` bytes have the
smallest hash of some string around it. Suffixes are therefore compared only with those that start at a
sample place with the same bytes, one bucket at a time, and bytes before the place are settled by ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.common import map_text, mix, slices, table, utf8, whole_groups
from shoplens.session import shared_dir

LENGTH = 50
GRAM = 20
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
#: Text whose samples may meet in one bucket; the number of buckets follows from it, with no fewer than 2 ** 12.
BUCKET_BYTES = 32 << 20
#: How many samples, and how many contexts, a task gathers before it sends them on.
FLUSH = 1_500_000
CONTEXT_FLUSH = 400_000
#: The bits of a sample that tell contexts apart besides their own hash.
TAG = 0xFFFF


def _spread(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values, from each place on."""
    pick, done = (np.minimum if least else np.maximum), 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def sample(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample places of all rows, in order, with a hash of the bytes there."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    n = len(data) - GRAM + 1
    value = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in (*range(8, GRAM - 8, 8), GRAM - 8):
        value ^= value >> np.uint64(32)
        value += words[at:at + n]
        value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xFF51AFD7ED558CCD)
    rank = (value >> np.uint64(32)).astype(np.uint32)
    ends = offsets[1:-1][:, None] - np.arange(1, GRAM)
    rank[ends[(ends >= 0) & (ends < len(rank))]] = np.iinfo(np.uint32).max
    width = BEFORE + 1
    if len(rank) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.pad(_spread(rank, width, True), width - 1)
    chosen = np.flatnonzero((rank == _spread(least, width, False)) & (rank < np.iinfo(np.uint32).max))
    return chosen, mix(value[chosen])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers with like bytes next to each other, so that small ones compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def bucket_bits(n_bytes: int) -> int:
    """How many bits of a sample's hash name its bucket, for ``n_bytes`` of text."""
    return max(12, (n_bytes // BUCKET_BYTES).bit_length())


def _keys(values: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each hash, followed by 32 more of its bits."""
    return (values >> np.uint64(64 - bits)) << np.uint64(32) | (values & np.uint64(0xFFFFFFFF))


def _samples(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The sample's hashes with their documents, a row for each bucket and some megabytes of text."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        docs, values = (np.concatenate(x) for x in zip(*held))
        held.clear()
        bucket = (values >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
        order = np.lexsort((docs, bucket)) if (np.diff(docs) < 0).any() else np.argsort(bucket, kind="stable")
        docs, values = docs[order], values[order].astype("<u4")
        bucket = bucket[order]
        starts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(bucket[starts].astype(np.int32)), "docs": pa.array([_packed(np.diff(docs[p], prepend=0)) for p in parts], pa.binary()),
            "hashes": pa.array([values[p].tobytes() for p in parts], pa.binary())})

    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        places, values = sample(data, offsets)
        if len(places):
            owner = np.searchsorted(offsets, places, side="right") - 1
            held.append((batch.column("doc_id").to_numpy()[owner], values))
        if sum(len(x) for x, _ in held) >= FLUSH:
            yield flush()
    if held:
        yield flush()


def _shared(rows: pa.Table) -> pa.RecordBatch:
    """(doc_id, sample): hashes that several texts have."""
    docs = [np.cumsum(_unpacked(x)) for x in rows["docs"].to_pylist()]
    key = np.concatenate([np.frombuffer(x, "<u4") for x in rows["hashes"].to_pylist()]).astype(np.int64)
    key |= np.repeat(rows["bucket"].to_numpy().astype(np.int64), [len(x) for x in docs]) << 32
    docs = np.concatenate(docs)
    order = np.argsort(key)
    key, docs = key[order], docs[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    keep = np.repeat(several, np.diff(np.append(starts, len(key))))
    key, docs = key[keep], docs[keep]
    order = np.lexsort((docs, key))
    key, docs = key[order], docs[order]
    new = (np.diff(key, prepend=-1) != 0) | (np.diff(docs, prepend=0) != 0)
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(docs[new]), "sample": pa.array(key[new])})


def _context_hashes(around: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashed = left.astype(np.uint64) * np.uint64(64) + right.astype(np.uint64)
    for word in np.pad(around, ((0, 0), (0, -CONTEXT % 8))).view(np.uint64).T:
        hashed = mix(hashed * np.uint64(3) + word)
    return hashed.view(np.int64)


def _contexts(batch: pa.RecordBatch, bits: int) -> dict[str, np.ndarray]:
    """The surroundings of each shared sample place: ``CONTEXT`` bytes, how many lie in the text, and a hash of them."""
    data, offsets = utf8(batch.column("text"))
    places, values = sample(data, offsets)
    key = _keys(values, bits)
    owner = np.searchsorted(offsets, places, side="right") - 1
    samples = batch.column("samples")
    wanted = samples.flatten().to_numpy().astype(np.uint64)
    of = np.repeat(np.arange(batch.num_rows), samples.value_lengths().to_numpy())
    own = lambda key, owner: mix(key + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keep = np.isin(own(key, owner), own(wanted, of))
    places, key, owner = places[keep], key[keep], owner[keep]
    left = np.minimum(places - offsets[owner], BEFORE)
    right = np.minimum(offsets[owner + 1] - places, LENGTH)
    whole = left + right >= LENGTH
    places, key, owner, left, right = (x[whole] for x in (places, key, owner, left, right))
    around = np.pad(data, (BEFORE, LENGTH))[places[:, None] + np.arange(CONTEXT)]
    at = np.arange(CONTEXT)
    around[(at < BEFORE - left[:, None]) | (at >= BEFORE + right[:, None])] = 0
    return {"doc_id": batch.column("doc_id").to_numpy()[owner], "place": places - offsets[owner], "sample": key.view(np.int64),
            "context": _context_hashes(around, left, right), "left": left, "right": right, "around": around}


def _places(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    found = _contexts(batch, bits)
    found["tag"] = found["sample"] & TAG
    return pa.RecordBatch.from_pydict({name: pa.array(found[name], pa.int64()) for name in ("doc_id", "place", "tag", "context")})


def _earliest(sample: np.ndarray, context: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """The rows that have each different context first, by sample."""
    order = np.lexsort((doc_id, context, sample))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(context[order]) != 0) | (np.diff(sample[order]) != 0)
    return order[new]


def _different(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each different context once with the first document that has it, a compressed row for each bucket of samples."""
    held: list[dict[str, np.ndarray]] = []
    pack = zstandard.ZstdCompressor().compress

    def flush() -> pa.RecordBatch:
        found = {name: np.concatenate([x[name] for x in held]) for name in held[0]}
        held.clear()
        first = _earliest(found["sample"], found["context"], found["doc_id"])
        sample, doc, left, right, around = (found[name][first] for name in ("sample", "doc_id", "left", "right", "around"))
        bucket = sample >> 32
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(bucket[starts].astype(np.int32)),
            "contexts": pa.array([pack(b"".join((_packed(doc[p]), sample[p].astype("<u4").tobytes(), left[p].astype(np.uint8).tobytes(),
                                                 right[p].astype(np.uint8).tobytes(), around[p].tobytes()))) for p in parts], pa.binary())})

    for batch in slices(batches):
        found = _contexts(batch, bits)
        if len(found["sample"]):
            held.append({name: found[name] for name in ("sample", "context", "doc_id", "left", "right", "around")})
        if sum(len(x["sample"]) for x in held) >= CONTEXT_FLUSH:
            yield flush()
    if held:
        yield flush()


def _unpack_contexts(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Sample, document, bytes to the left and right, and surroundings of all contexts in ``rows``."""
    unpack = zstandard.ZstdDecompressor().decompress
    found = []
    for bucket, packed in zip(rows["bucket"].to_pylist(), rows["contexts"].to_pylist()):
        raw = unpack(packed)
        n = len(raw) // (8 + 4 + 1 + 1 + CONTEXT)
        doc, sample, left, right, around = (raw[a * n:b * n] for a, b in ((0, 8), (8, 12), (12, 13), (13, 14), (14, 14 + CONTEXT)))
        found.append((np.frombuffer(sample, "<u4").astype(np.int64) | bucket << 32, _unpacked(doc), np.frombuffer(left, np.uint8).astype(np.int64),
                      np.frombuffer(right, np.uint8).astype(np.int64), np.frombuffer(around, np.uint8).reshape(-1, CONTEXT)))
    return tuple(map(np.concatenate, zip(*found)))


def _ranks(words: np.ndarray, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings within their sample value, and how many bytes each shares with the one before it."""
    padded = np.pad(words, ((0, 0), (0, -words.shape[1] % 8)))
    columns = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    order = np.lexsort((*columns.T[::-1], sample))
    same = words[order[1:]] == words[order[:-1]]
    shared = np.where(same.all(1), words.shape[1], np.argmin(same, axis=1))
    shared[sample[order[1:]] != sample[order[:-1]]] = -1
    return order, np.append(-1, shared)


def _firsts(rows: pa.Table) -> pa.RecordBatch:
    """For each context the first document that has the string from each of its starts, as runs of starts."""
    sample_, doc, left, right, around = _unpack_contexts(rows)
    context = _context_hashes(around, left, right)
    first = _earliest(sample_, context, doc)
    sample_, doc, left, right, around, context = (x[first] for x in (sample_, doc, left, right, around, context))
    n = len(around)
    after, shared_after = _ranks(around[:, BEFORE:], sample_)
    before, shared_before = _ranks(around[:, :BEFORE][:, ::-1], sample_)
    none = np.iinfo(np.int64).max
    firsts = np.full((n, BEFORE + 1), none)
    one, other = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for back in range(BEFORE + 1):
        one[after] = np.cumsum(shared_after < LENGTH - back)
        other[before] = np.cumsum(shared_before < back)
        whole = np.flatnonzero((left >= back) & (right >= LENGTH - back))
        if not len(whole):
            continue
        string = one[whole] * (n + 1) + other[whole]
        order = np.argsort(string)
        starts = np.flatnonzero(np.diff(string[order], prepend=-1))
        least = np.minimum.reduceat(doc[whole[order]], starts)
        firsts[whole[order], back] = np.repeat(least, np.diff(np.append(starts, len(whole))))
    new = np.ones_like(firsts, bool)
    new[:, 1:] = firsts[:, 1:] != firsts[:, :-1]
    row, low = np.nonzero(new)
    high = np.append(low[1:], 0) - 1
    high[np.append(row[1:] != row[:-1], True)] = BEFORE
    some = firsts[row, low] != none
    row, low, high = row[some], low[some], high[some]
    return pa.RecordBatch.from_pydict({"tag": pa.array(sample_[row] & TAG), "context": pa.array(context[row]), "low": pa.array(low, pa.int32()),
                                       "high": pa.array(high, pa.int32()), "first": pa.array(firsts[row, low])})


def _cut(text: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the (start, end) ``ranges``, and the number of runs they form; ranges that touch form one."""
    if not len(ranges):
        return text, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0] + (gone[1:] & ~gone[:-1]).sum())


def _own_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with an id for each different text, in the order of doc_id, and how many low bits of it tell texts of one doc_id apart.

    Where no doc_id has several texts, that is the doc_id as it is.
    """
    same = F.xxhash64(F.coalesce("text", F.lit("")))
    several = docs.groupBy("doc_id").agg(F.min(same).alias("low"), F.max(same).alias("high")).where("low < high").select("doc_id").checkpoint()
    if several.isEmpty():
        return docs, 0
    numbers = (docs.select("doc_id", same.alias("same")).join(several, "doc_id", "left_semi").distinct()
               .withColumn("number", F.row_number().over(Window.partitionBy("doc_id").orderBy("same")) - 1).checkpoint())
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    most = numbers.agg(F.max("number")).first()[0]
    bits = most.bit_length()
    if max(-low, high + 1).bit_length() + bits > 63:
        raise ValueError(f"a doc_id has {most + 1} texts, which leaves too few bits for ids up to {max(-low, high)}")
    numbered = docs.withColumn("same", same).join(numbers, ["doc_id", "same"], "left")
    return numbered.select((F.shiftleft("doc_id", bits) + F.coalesce("number", F.lit(0))).alias("doc_id"), "text", "row"), bits


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) every byte that lies in a string of 50 bytes which also
    starts in a text with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256, kept (the bytes left over as
    text; a character that lost some of its bytes goes from that text) and row, a struct of the other columns.
    Strings are judged on the texts as they came, in UTF-8.

    A null text counts as empty, and texts under 50 bytes are left alone. Rows without an id are left out; of
    rows that repeat an id, with the same text or another, none counts as earlier. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.struct(*[x for x in docs.columns if x != "text"]).alias("row")).where("doc_id is not null")
    docs, low_bits = _own_ids(docs)
    earlier = F.shiftright("first", low_bits) < F.shiftright("doc_id", low_bits)
    bits = bucket_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    # A copy of an earlier text goes as a whole, and its strings are the earlier text's.
    texts = docs.select("doc_id", F.sha2("text", 256).alias("same"), F.octet_length("text").alias("end"))
    copies = (texts.join(texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "same")
              .where(earlier & (F.col("end") >= LENGTH)).select("doc_id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long")).checkpoint())
    # Merge joins deal the texts by doc_id, and all uses of them share that one shuffle.
    samples = (docs.hint("merge").join(copies.select("doc_id"), "doc_id", "left_anti")
               .mapInArrow(lambda batches: _samples(batches, bits), "bucket int, docs binary, hashes binary")
               .repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(lambda batches: (_shared(x) for x in whole_groups(batches, "bucket")), "doc_id long, sample long")
               .groupBy("doc_id").agg(F.collect_list("sample").alias("samples")))
    marked = docs.hint("merge").join(samples, "doc_id")
    places = map_text(marked, lambda batch: _places(batch, bits), "doc_id long, place long, tag long, context long")
    firsts = (marked.mapInArrow(lambda batches: _different(batches, bits), "bucket int, contexts binary")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(lambda batches: (_firsts(x) for x in whole_groups(batches, "bucket", 4 << 20)), "tag long, context long, low int, high int, first long"))
    ranges = (places.join(firsts, ["tag", "context"]).where(earlier)
              .select("doc_id", (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + LENGTH).alias("end"))
              .union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ranges = batch.column("ranges")
        pairs = ranges.flatten()
        pairs = np.stack([pairs.field("start").to_numpy(), pairs.field("end").to_numpy()], axis=1)
        ends = np.cumsum(np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        data, offsets = utf8(batch.column("text"))
        raw = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        kept = [_cut(text, part) for text, part in zip(raw, np.split(pairs, ends[:-1]))]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(x) for x in raw], pa.int64()),
            "n_removed": pa.array([len(x) - len(y) for x, (y, _) in zip(raw, kept)], pa.int64()),
            "n_spans": pa.array([n for _, n in kept], pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(y).hexdigest() for y, _ in kept]),
            "kept": pa.array([y.decode(errors="ignore") for y, _ in kept]), "row": batch.column("row")})

    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string").add(docs.schema["row"])
    return map_text(docs.hint("merge").join(ranges, "doc_id", "left"), cut, schema).withColumn("doc_id", F.shiftright("doc_id", low_bits))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the strings that earlier ones have."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).drop("kept", "row")
