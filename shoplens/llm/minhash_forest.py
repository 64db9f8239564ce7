"""Near-duplicate texts: candidates from sorted MinHash prefixes, links confirmed on whole word-shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, mix, slices, table, utf8, whole_groups, word_hashes
from shoplens.llm.components import connected_components
from shoplens.session import shared_dir

TREES = 16
#: How many values of a sorted signature texts share, from the shallowest region to the deepest.
DEPTHS = (4, 6, 8)
#: A region with more shingles than this, 8 MB, is split by a longer prefix.
REGION_SHINGLES = 1 << 20
WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SHINGLE_BITS = np.uint64(48)


def shingles(data: np.ndarray, offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each row as 48-bit hashes, sorted by row, and how many each row has.

    A-Z are lower-cased and words end at ASCII white space. A row with some but fewer than ``n_words``
    words has them all as one shingle.
    """
    words, owner = word_hashes(data + np.uint8(32) * ((data >= 65) & (data <= 90)), offsets, WORD)
    value = words.copy()
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(sizes) - sizes
    left = (first + sizes)[owner] - np.arange(len(words))
    for k in range(1, n_words):
        more = np.flatnonzero(left > k)
        value[more] = mix(value[more] * np.uint64(3) + words[more + k])
    whole = (left >= n_words) | ((sizes[owner] < n_words) & (left == sizes[owner]))
    keys = np.unique((owner[whole].astype(np.uint64) << SHINGLE_BITS) | (value[whole] >> np.uint64(16)))
    return keys & ((np.uint64(1) << SHINGLE_BITS) - np.uint64(1)), np.bincount(keys >> SHINGLE_BITS, minlength=len(offsets) - 1)


def _sketch(n_words: int):
    rng = np.random.default_rng(5)
    factors, terms = rng.integers(0, 2**32, (2, TREES * DEPTHS[-1]), np.uint32)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, sizes = shingles(*utf8(batch.column("text")), n_words)
        some = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[some]
        same = np.zeros(len(sizes), np.uint64)
        regions = np.zeros((len(sizes), TREES, len(DEPTHS)), np.uint64)
        if some.any():
            same[some] = np.add.reduceat(mix(values), starts)
            short = values.astype(np.uint32)
            for tree in range(TREES):
                prefix = np.full(some.sum(), tree, np.uint64)
                for depth in range(DEPTHS[-1]):
                    at = tree * DEPTHS[-1] + depth
                    least = np.minimum.reduceat(short * (factors[at] | np.uint32(1)) + terms[at], starts)
                    prefix = mix(prefix * np.uint64(5) + least)
                    if depth + 1 in DEPTHS:
                        regions[some, tree, DEPTHS.index(depth + 1)] = prefix
        flat = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * x[0].size, pa.int32()), pa.array(x.ravel().view(np.int64)))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                                           "same": pa.array(same.view(np.int64)), "shallow": flat(np.ascontiguousarray(regions[:, :, 0])),
                                           "regions": flat(regions)})
    return run


def group_sets(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set another one, the same for all sets that are linked directly or through others.

    ``values`` holds the sets one after the other. A set that has been reached is compared with those that
    haven't and are neither too small nor too large, so the search ends early where many sets are alike.
    """
    _, values = np.unique(values, return_inverse=True)
    values, starts = values.astype(np.int32), np.cumsum(sizes) - sizes
    lead = np.full(len(sizes), -1)
    mark = np.zeros(values.max() + 1, np.int32)
    # The sets that are left, by size, and their values; those reached since stay until they are a quarter.
    left = np.argsort(sizes, kind="stable")
    places = lambda sets: np.repeat(starts[sets] - (np.cumsum(sizes[sets]) - sizes[sets]), sizes[sets]) + np.arange(sizes[sets].sum())
    rest, ends = values[places(left)], np.cumsum(sizes[left])
    gone = 0
    for first in range(len(sizes)):
        if lead[first] >= 0:
            continue
        lead[first] = first
        gone += 1
        reached = [first]
        while reached and gone < len(left):
            at = reached.pop()
            own, size = values[starts[at]:starts[at] + sizes[at]], sizes[at]
            low, high = np.searchsorted(sizes[left], [-(-percent * size // 100), 100 * size // percent + 1])
            if low == high:
                continue
            near = left[low:high]
            begin = ends[low] - sizes[near[0]]
            mark[own] = 1
            both = np.add.reduceat(mark[rest[begin:ends[high - 1]]], ends[low:high] - sizes[near] - begin)
            mark[own] = 0
            new = near[(lead[near] < 0) & (100 * both >= percent * (sizes[near] + size - both))]
            lead[new] = first
            reached += new.tolist()
            gone += len(new)
            if 4 * gone > len(left):
                left = left[lead[left] < 0]
                rest, ends, gone = values[places(left)], np.cumsum(sizes[left]), 0
    return lead


def _group(rows: pa.Table, percent: int) -> pa.RecordBatch:
    region, doc = rows["region"].to_numpy(), rows["doc_id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
    lead = doc.copy()
    borders = np.flatnonzero(np.diff(region, prepend=region[0] - 1))
    for start, end in zip(borders, [*borders[1:], len(region)]):
        if end - start > 1:
            part = sets[start:end]
            lead[start:end] = doc[start + group_sets(np.concatenate(part), np.array([len(x) for x in part]), percent)]
    linked = lead != doc
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc[linked]), "lead": pa.array(lead[linked])})


def _regions(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, region): which texts are compared first, and (doc_id, n_shingles, key): whose candidates they don't cover.

    Texts whose signatures share the first values in one of the sorted orders are candidates.
    A set of candidates that hang together is one region. Where such a set has too many shingles, each
    order cuts it by longer prefixes, to the shortest at which the region is small enough; texts that
    share even the longest one are dealt to parts at random, differently in each order. That joins most
    texts of large groups cheaply. The shortest prefixes that were too large for one region come back
    as the second table, for ``_across``.
    """
    shallow = sketches.select("doc_id", F.explode("shallow").alias("key"))
    leads = shallow.groupBy("key").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(shallow.join(leads, "key"), "doc_id", "lead")
    groups = groups.union(groups.select("component", "component").distinct()).toDF("doc_id", "component")
    members = groups.join(sketches, "doc_id").select("doc_id", "component", "n_shingles")
    large = F.col("weight") > REGION_SHINGLES
    sized = groups.join(members.groupBy("component").agg(F.sum("n_shingles").alias("weight")), "component").checkpoint()
    small = sized.where(~large).select("doc_id", F.xxhash64("component").alias("region"))

    prefixes = (sketches.join(sized.where(large).select("doc_id"), "doc_id")
                .select("doc_id", "n_shingles", F.posexplode("regions").alias("place", "key")))
    weights = prefixes.groupBy("key").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("n"))
    level = F.col("place") % len(DEPTHS)
    fits = ~large | (F.col("n") <= 16)
    parts = F.when(fits, 1).otherwise(F.ceil(F.col("weight") / REGION_SHINGLES))
    tree = F.floor(F.col("place") / len(DEPTHS))
    cut = (prefixes.join(weights, "key").groupBy("doc_id", tree.alias("tree"))
           .agg(F.min(F.struct(F.when(fits, level).otherwise(2 * len(DEPTHS) - level).alias("rank"), "key", parts.alias("parts"))).alias("best"))
           .select("doc_id", F.xxhash64("best.key", F.pmod(F.xxhash64("doc_id", "tree"), "best.parts")).alias("region")))
    regions = small.union(cut)
    regions = regions.join(regions.groupBy("region").count().where("count > 1").select("region"), "region").select("doc_id", "region")
    return regions, prefixes.where(level == 0).join(weights.where(~fits).select("key"), "key").select("doc_id", "n_shingles", "key")


def _across(wide: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, region) such that all texts of a key that ``links`` leave in different groups meet in a region.

    The heaviest group of a key needs no comparison within itself. So its blocks meet those of the other
    texts only, and these meet each other too. A key whose texts are all in one group is done.
    """
    groups = connected_components(links, "doc_id", "lead").toDF("doc_id", "component")
    members = wide.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = members.groupBy("key", "component").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("n"))
    keys = (sizes.groupBy("key").agg(F.max(F.struct("weight", "n", "component")).alias("main"), F.sum("weight").alias("weight"), F.sum("n").alias("n"))
            .where("main.n < n"))
    blocks = lambda weight, n: F.least(F.ceil(weight / REGION_SHINGLES), F.ceil(n / 8))
    keys = keys.select("key", F.col("main.component").alias("main"), blocks(F.col("main.weight"), F.col("main.n")).alias("first"),
                       blocks(F.col("weight") - F.col("main.weight"), F.col("n") - F.col("main.n")).alias("others"))
    dealt = (members.join(keys, "key").withColumn("inside", F.expr("component = main"))
             .withColumn("mine", F.expr("if(inside, pmod(xxhash64(doc_id), first), first + pmod(xxhash64(doc_id), others))"))
             .withColumn("other", F.explode(F.expr("sequence(if(inside, first, 0), first + others - 1)"))).where("mine <> other"))
    return dealt.select("doc_id", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("region"))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts of ``docs`` (doc_id, text) whose sets of ``n_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Texts with equal sets are linked at once and one of them stands for all. Of the others, those that
    are candidates by their signatures are compared on their whole sets, unless others already join them.
    A pair at the limit shares one of the short prefixes with a probability over 0.999, however many texts
    do so. Returns doc_id, n_shingles, component_id (the
    smallest linked id) and kept (whether that is its own).

    Null texts and texts without words have no shingles and are linked with nothing. Rows without an id
    are left out; rows that repeat an id count as copies. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = map_text(docs, _sketch(n_words), "doc_id long, n_shingles long, same long, shallow array<long>, regions array<long>").checkpoint()
    some = sketches.where("n_shingles > 0")
    first = some.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("lead"))
    copies = some.select("doc_id", "same", "n_shingles").join(first, ["same", "n_shingles"]).where("doc_id > lead").select("doc_id", "lead")
    regions, wide = _regions(some.join(first.select(F.col("lead").alias("doc_id")), "doc_id", "left_semi"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, sizes = shingles(*utf8(batch.column("text")), n_words)
            ends = np.cumsum(sizes)
            raw = [values[end - size:end].tobytes() for end, size in zip(ends, sizes)]
            rows = ((doc, region, own) for doc, regions, own in zip(batch.column("doc_id").to_pylist(), batch.column("regions").to_pylist(), raw)
                    for region in regions)
            while part := list(islice(rows, max(1, (4 << 20) // max(map(len, raw))))):
                ids, where, own = zip(*part)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "region": pa.array(where, pa.int64()), "shingles": pa.array(own, pa.binary())})

    def compare(regions: DataFrame) -> DataFrame:
        wanted = regions.groupBy("doc_id").agg(F.collect_list("region").alias("regions"))
        members = docs.join(wanted, "doc_id").mapInArrow(sets, "doc_id long, region long, shingles binary")
        return (members.repartition("region").sortWithinPartitions("region")
                .mapInArrow(lambda batches: (_group(x, percent) for x in whole_groups(batches, "region")), "doc_id long, lead long").checkpoint())

    links, wide = compare(regions), wide.checkpoint()
    if not wide.isEmpty():
        links = links.union(compare(_across(wide, links)))
    joined = connected_components(copies.union(links), "doc_id", "lead")
    return (sketches.select("doc_id", "n_shingles").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 percent alike."""
    return near_duplicates(table(spark, folder, "documents"), n_words=2)
