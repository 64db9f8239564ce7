"""Near-duplicate embeddings, found through spherical caps around the directions of random product codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import table, whole_groups
from shoplens.llm.components import connected_components
from shoplens.session import shared_dir

BLOCKS = 2
#: The chance that a pair at the cosine limit shares no cap stays under this, whatever the number of rows.
MISSED = 0.001


@dataclass(frozen=True)
class Filters:
    """Several codes and the caps' height. A code has a rotation and directions that are sums of one word from each block of dimensions."""

    codes: tuple[tuple[np.ndarray, tuple[np.ndarray, ...]], ...]
    height: float

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, direction) for every direction whose product with a row exceeds the height, by row.

        Products add up block by block; a partial sum goes on only while the best words left could
        still lift it over the height.
        """
        found = [self._decode(unit @ turn, words, number) for number, (turn, words) in enumerate(self.codes)]
        row, code = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(row, kind="stable")
        return row[order], code[order]

    def _decode(self, unit: np.ndarray, blocks: tuple[np.ndarray, ...], number: int) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([words.shape[1] for words in blocks])
        scores = [unit[:, end - words.shape[1]:end] @ words.T for end, words in zip(ends, blocks)]
        row, code, total = np.arange(len(unit)), np.full(len(unit), number), np.zeros(len(unit))
        for block, score in enumerate(scores):
            left = sum((s.max(1) for s in scores[block + 1:]), np.zeros(len(unit)))
            sums = total[:, None] + score[row]
            keep, word = np.nonzero(sums + left[row][:, None] > self.height)
            row, code, total = row[keep], code[keep] * score.shape[1] + word, sums[keep, word]
        return row, code


def make_filters(dimensions: int, rows: int, least: float, per_code: int = 4, seed: int = 11) -> Filters:
    """As many random codes as it takes for a pair with a cosine of ``least`` to share a cap, but for a chance of ``MISSED``.

    A code has about two directions a row, and a vector lies in ``per_code`` of its caps on average. So a
    cap holds about as many unrelated vectors whatever the number of rows. As each code is rotated at
    random, it misses all pairs of one cosine with the same chance, which is measured on random pairs.
    Where a code would miss nearly all, its caps are widened.
    """
    sizes = [len(x) for x in np.array_split(np.arange(dimensions), BLOCKS) if len(x)]
    n_words = max(12, int(np.ceil((2 * rows) ** (1 / len(sizes)))))
    rng = np.random.default_rng(seed)
    a, b = rng.standard_normal((2, 1000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    if dimensions > 1:
        b -= (a * b).sum(1, keepdims=True) * a
        b = least * a + np.sqrt(1 - least**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    else:
        b = a
    codes, chance = [], 1.0
    while chance >= MISSED:
        turn, upper = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        code = ((turn * np.sign(np.diag(upper))).astype(np.float32),
                tuple(rng.standard_normal((n_words, size)) / np.sqrt(dimensions) for size in sizes))
        share = per_code / n_words ** len(sizes)
        height = NormalDist().inv_cdf(1 - share) / np.sqrt(dimensions) if share < 1 else -np.inf
        missed = _missed(Filters((code,), height), a, b)
        if missed > 0.8 and share < 1:
            codes, chance, per_code = [], 1.0, 2 * per_code
            continue
        codes.append(code)
        chance *= missed
    return Filters(tuple(codes), height)


def _missed(filters: Filters, a: np.ndarray, b: np.ndarray) -> float:
    """The share of pairs of rows that have no cap in common, rounded up by three pairs as none may be seen by luck."""
    found = 0
    for start in range(0, len(a), 100):
        (row, code), (other, same) = (filters.decode(x[start:start + 100]) for x in (a, b))
        found += len({x for x, _ in set(zip(row.tolist(), code.tolist())) & set(zip(other.tolist(), same.tolist()))})
    return (len(a) - found + 3) / (len(a) + 3)


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Links among the rows of each (cap, low, high), counted in the smallest cap that both ends share."""
    rows = rows.combine_chunks()
    cap, low, high, mine, vec, copies = (rows[name].to_numpy() for name in ("cap", "low", "high", "mine", "vec_id", "copies"))
    unit = _unit(rows["embedding"].combine_chunks())
    caps = rows["caps"].combine_chunks()
    sizes, codes = np.diff(caps.offsets.to_numpy()), caps.flatten().to_numpy()
    upto = np.append(0, np.cumsum(sizes))
    borders = np.flatnonzero((np.diff(cap, prepend=-1) != 0) | (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0))
    degree, lead = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start, end in zip(borders, [*borders[1:], len(rows)]):
        own = mine[start:end] == low[start]
        a = np.flatnonzero(own)
        b = a if low[start] == high[start] else np.flatnonzero(~own)
        near = unit[start + a] @ unit[start + b].T >= least
        if b is a:
            near = np.triu(near, 1)
        if not near.any():
            continue
        i, j = (start + x for x in (a[np.nonzero(near)[0]], b[np.nonzero(near)[1]]))
        # Pairs that share a smaller cap are counted there.
        earlier = codes[upto[start]:upto[end]]
        owner = np.repeat(np.arange(end - start), sizes[start:end])[earlier < cap[start]]
        _, which, times = np.unique(earlier[earlier < cap[start]], return_inverse=True, return_counts=True)
        column = np.cumsum(times > 1) - 1
        shared = times[which] > 1
        table_ = np.zeros((end - start, int((times > 1).sum())), np.float32)
        table_[owner[shared], column[which[shared]]] = 1
        new = near & (table_[a] @ table_[b].T == 0)
        np.add.at(degree, start + a, new @ copies[start + b])
        np.add.at(degree, start + b, new.T @ copies[start + a])
        # A forest stands for the links: each row points at the first row that it can be joined to.
        while True:
            new_lead = lead.copy()
            np.minimum.at(new_lead, i, lead[j])
            np.minimum.at(new_lead, j, lead[i])
            new_lead = new_lead[new_lead]
            if np.array_equal(new_lead[start:end], lead[start:end]):
                break
            lead = new_lead
    some = np.flatnonzero((degree > 0) | (lead != np.arange(len(rows))))
    return pa.RecordBatch.from_pydict({"vec_id": pa.array(vec[some]), "links": pa.array(degree[some]), "lead": pa.array(vec[lead[some]])})


def _of_each_length(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.list_value_length(rows["embedding"])
    for length in pc.unique(lengths).to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def near_duplicates(vectors: DataFrame, least: float = 0.95, block: int = 512) -> DataFrame:
    """Link all rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``least``.

    Equal vectors are one class with a count. Each class is dealt to every cap that it lies in; caps
    with more than ``block`` classes are dealt as pairs of blocks, so a hot one is spread over tasks.
    All cosines within a cap are computed in double precision. A close pair is missed with a chance under
    ``MISSED``; nothing below ``least`` is linked. Returns vec_id, n_links, component_id, kept.

    Vectors are compared with those of their own length. Those that are null, empty, zero, or that hold
    nulls or non-finite numbers are linked with nothing. Rows with a null id are left out. Repeated ids count as copies.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null")
    fine = rows.where("size(embedding) > 0 and forall(embedding, x -> coalesce(not isnan(x) and abs(x) < double('inf'), false)) "
                      "and exists(embedding, x -> x <> 0)")
    sizes = fine.groupBy(F.size("embedding").alias("n")).count().where("count > 1").orderBy("n").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    filters = {x["n"]: (place, make_filters(x["n"], x["count"], least)) for place, x in enumerate(sizes)}
    fine = fine.where(F.size("embedding").isin(list(filters)))
    classes = fine.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for length, part in _of_each_length(batch.slice(start, 256)):
                    place, own = filters[length]
                    row, code = own.decode(_unit(part.column("embedding")))
                    offsets = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))), pa.int32())
                    yield pa.RecordBatch.from_pydict({
                        "vec_id": part.column("vec_id").cast(pa.int64()), "copies": part.column("copies"), "embedding": part.column("embedding"),
                        "caps": pa.ListArray.from_arrays(offsets, pa.array(code * len(filters) + place))})

    dealt = classes.mapInArrow(deal, f"vec_id long, copies long, embedding {fine.schema['embedding'].dataType.simpleString()}, caps array<long>").checkpoint()
    parts = dealt.select(F.explode("caps").alias("cap")).groupBy("cap").count().where("count > 1").select(
        "cap", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    member = (dealt.withColumn("cap", F.explode("caps")).join(parts, "cap")
              .withColumn("mine", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}))
    found = (member.select("cap", "low", "high", "mine", "vec_id", "copies", "embedding", "caps")
             .repartition("cap", "low", "high").withColumn("group", F.xxhash64("cap", "low", "high"))
             .sortWithinPartitions("group", "cap", "low", "high")
             .mapInArrow(lambda batches: (_links(part, least) for x in whole_groups(batches, "group") for _, part in _of_each_length(x)), "vec_id long, links long, lead long")
             .checkpoint())
    joined = connected_components(found, "vec_id", "lead").withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    per_class = (classes.join(links, "vec_id", "left").join(joined, "vec_id", "left")
                 .select("embedding", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "vec_id"))
                 .toDF("embedding", "n_links", "component_id"))
    linked = fine.join(per_class, "embedding").select("vec_id", "n_links", "component_id")
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicates(table(spark, folder, "embeddings"))
