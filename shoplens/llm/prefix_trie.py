"""A trie of conversations that begin alike, built from digests of blocks of turns.

Conversations are grouped by whole blocks first. Turns within a block are told apart only where the
conversations of one beginning go on with different blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import table
from shoplens.session import shared_dir

#: Turns in a block.
BLOCK = 4
#: How many conversation ids are joined into one text before they are hashed.
IDS_PER_PIECE = 65_536


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, chars) per turn: its place from 1, two 64-bit hashes of role and text, and the text's length.

    Turns are ordered by ``turn``, null first; turns of equal number are ordered by their hashes. Null roles and
    texts count as empty, rows without a conv_id are left out, and repeated rows are turns of their own.
    The turns of one conversation are put in order by one task, without their texts.
    """
    shared_dir(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.char_length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return turns.select("conv_id", F.row_number().over(order).alias("place"), "a", "b", "chars").checkpoint()


def starts(turns: DataFrame) -> DataFrame:
    """A row of place 0 for each conversation, which stands for the root."""
    return turns.where("place = 1").selectExpr("conv_id", "0 as place", "0L as a", "0L as b", "0 as chars")


def share_openings(turns: DataFrame, family: int = 100, longest: int = 5) -> DataFrame:
    """Replace the first turns of each conversation by those of the first one in its ``family`` of ids.

    How many, up to ``longest``, depends on a hash of the id. Conversations whose family has no first one
    lose these turns; one that is left without turns keeps its row of place 0.
    """
    heads = (turns.where(f"conv_id % {family} = 0 and place <= {longest}").groupBy(F.col("conv_id").alias("first_id"))
             .agg(F.collect_list(F.struct("place", "a", "b", "chars")).alias("head")))
    changed = (starts(turns).select("conv_id", F.expr(f"conv_id - conv_id % {family}").alias("first_id"),
                                    (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).alias("h"))
               .join(heads, "first_id", "left").select("conv_id", "h", F.expr("filter(coalesce(head, array()), x -> x.place <= h)").alias("head")))
    own = (turns.join(changed.select("conv_id", "h", F.size("head").alias("given")), "conv_id").where("place > h")
           .select("conv_id", F.expr("cast(place - h + given as int)").alias("place"), "a", "b", "chars"))
    return own.union(changed.select("conv_id", F.inline("head"))).union(starts(turns))


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks, with a digest of all turns before the block and of those up to its end.

    A digest is the exclusive or of hashes that depend on a turn and its place, so that blocks and turns
    can be put together in any order. 128 bits keep different beginnings apart.
    """
    placed = F.col("place") > 0
    hashed = turns.select("conv_id", "place", "chars", F.when(placed, F.xxhash64("place", "a", "b")).otherwise(0).alias("a"),
                          F.when(placed, F.xxhash64("b", "place", "a")).otherwise(0).alias("b"))
    blocks = hashed.groupBy("conv_id", F.ceil(F.col("place") / BLOCK).alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.array_sort(F.collect_list(F.struct("place", "chars", "a", "b"))).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("block")
    so_far = [F.bit_xor(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in "ab"]
    ends = blocks.select("conv_id", "block", "turns", F.struct(*so_far).alias("end"))
    return ends.select("*", F.lag("end").over(order).alias("begin"), F.lead("block").over(order).isNull().alias("last")).checkpoint()


def _merge(parts: DataFrame, **totals: tuple[Callable[[str], Column], str]) -> DataFrame:
    """One row per node. Parts of blocks without siblings are nodes already; the others are summed up by node."""
    keys = ["node", "parent", "depth", "chars"]
    alone = parts.where("alone").select(*keys, *[F.col(column).alias(name) for name, (_, column) in totals.items()])
    return alone.union(parts.where("not alone").groupBy(*keys).agg(*[total(column).alias(name) for name, (total, column) in totals.items()]))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted (a, b, conv_id) rows into one text per node and batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        first = np.unique(np.concatenate([[0], cuts, np.arange(0, len(a), IDS_PER_PIECE)]))
        texts = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(first, [*first[1:], len(a)])]
        yield pa.RecordBatch.from_pydict({"a": pa.array(a[first]), "b": pa.array(b[first]), "conv_id": pa.array(ids[first]), "ids": pa.array(texts)})


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, joined by commas; the pieces come sorted and are never held together."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) for (node, conv_id): the hash of all ids that end at a node.

    A hash reads its input in order, so one task must see all ids of a node. It gets them as ready
    pieces of text, which many tasks have sorted and joined.
    """
    pieces = (ends.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(_id_pieces, "a long, b long, conv_id long, ids string"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_hash_pieces, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie over conversations given as ``turn_digests`` with ``starts``.

    A node is a beginning that one or more conversations share; these are its members. ``conv_id``, the
    smallest member, and ``depth``, the number of turns, name it, and its last text is that turn of that
    conversation. ``saved_tokens`` is how many characters of its subtree are repeats, which a cache of
    beginnings would save. An empty table gives no rows.

    Sums over subtrees need no walk over the tree. Each node belongs to its smallest member, and a
    conversation's own nodes lie in the subtree of every node that it is a member of, but for those above.
    So a second grouping, of what conversations own, gives the sums.
    """
    blocks = _blocks(turns)
    whole = blocks.groupBy("begin", "end").agg(F.any_value("turns").alias("turns"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"))
    alone = whole.groupBy("begin").agg(F.count(F.lit(1)).alias("siblings"), F.min("end").alias("end")).where("siblings = 1")
    marked = whole.join(alone.select("end", F.lit(True).alias("alone")), "end", "left").withColumn("alone", F.col("alone").isNotNull())
    digest = lambda upto: F.struct(*[F.aggregate(F.slice("turns", 1, upto), F.coalesce(F.col(f"begin.{c}"), F.lit(0)).cast("long"),
                                                 lambda total, turn: total.bitwiseXOR(turn[c])).alias(c) for c in "ab"])
    at = F.col("at")
    parts = (marked.select("*", F.posexplode("turns").alias("at", "turn"))
             .select("end", "alone", "n", "low", digest(at + 1).alias("node"), F.when(F.col("turn.place") > 0, digest(at)).alias("parent"),
                     F.col("turn.place").alias("depth"), "turn.chars").checkpoint())

    nodes = _merge(parts, n_convs=(F.sum, "n"), conv_id=(F.min, "low")).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = (nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("saved", saved)
             .withColumn("above", F.coalesce(F.sum("saved").over(own), F.lit(0))).checkpoint())

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = blocks.join(owned, "conv_id").groupBy("end").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    totals = _merge(parts.join(sums, "end"), below=(F.sum, "saved"), n_leaves=(F.sum, "leaves")).select("node", "below", "n_leaves")
    ends = _end_digests(blocks.where("last").select(F.col("end").alias("node"), "conv_id"))
    # The children of the root, of which there may be very many, are told by their depth and meet in no join.
    parents = nodes.where("n_children > 0 and depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_low"))
    root = nodes.agg(F.min("conv_id")).first()[0]
    deep = nodes.where("depth > 1").join(parents, "parent", "left")
    shallow = nodes.where("depth <= 1").withColumn("parent_low", F.when(F.col("depth") == 1, F.lit(root)))
    return (deep.unionByName(shallow).join(totals, "node").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent_low").cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("below") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def build_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conv_id, turn, role, text) as they are."""
    turns = turn_digests(conversations)
    return prefix_trie(turns.union(starts(turns)))


def share_and_build(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations after those of one family have been given common openings."""
    return prefix_trie(share_openings(turn_digests(table(spark, folder, "conversations"))))
