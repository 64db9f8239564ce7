"""Draw the documents that are most like a target collection, by importance weights over hashed words."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, table
from shoplens.operators.ranking import global_positions
from shoplens.session import shared_dir

BUCKETS = 10_000
#: How many random keys split the range of scores in each round of the search for the last winner.
PIVOTS = 32
#: Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
WORDS = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))
#: How many different features a task remembers at once.
REMEMBERED = 500_000


class _Buckets(dict):
    """The bucket of each feature, remembered."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket


def features(text: bytes, longest: int, buckets: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words of ``text``, and how many words it has."""
    words = text.translate(WORDS).split()
    runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)), len(words)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, longest: int) -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket. Each batch of texts is counted where it lies."""
    buckets = _Buckets()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(text, longest, buckets)[0] for text in _texts(batch)]
        counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
        some = np.flatnonzero(counts)
        return pa.RecordBatch.from_pydict({"bucket": pa.array(some), "n": pa.array(counts[some])})

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in map_text(docs.select("text"), count, "bucket long, n long", limit=16 << 20).groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more frequent it is in the target, rounded down."""
    s, t = source.sum() + float(BUCKETS), target.sum() + float(BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def noise(doc_id: int, seed: int) -> int:
    """Gumbel noise, so that the highest sums of weight and noise are a draw by weight without replacement."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score) of every row of ``docs``; without a doc_id the score is null."""
    buckets = _Buckets()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(text, longest, buckets) for text in _texts(batch)]
        ids = batch.column("doc_id").to_pylist()
        weight = [int(gain[own].sum()) for own, _ in found]
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_features": pa.array([len(own) for own, _ in found], pa.int64()),
            "n_words": pa.array([n for _, n in found], pa.int64()), "weight": pa.array(weight, pa.int64()),
            "score": pa.array([None if i is None else w + noise(i, seed) for i, w in zip(ids, weight)], pa.int64())})

    return map_text(docs.select("doc_id", "text"), run, "doc_id long, n_features long, n_words long, weight long, score long")


def last_winner(rows: DataFrame, k: int) -> tuple[int, int] | None:
    """The (-score, doc_id) that is the ``k``-th smallest of ``rows``, null for an empty draw.

    Each round draws a few random keys from the range that is left, counts exactly how many rows lie
    below each and on it, and goes on between the two neighbours of the wanted one.
    """
    if k < 1:
        return None
    key = F.struct((-F.col("score")).alias("order"), F.col("doc_id").alias("id"))
    keys, wanted, turn = rows.select(key.alias("key")), k, 0
    while True:
        turn += 1
        pivots = sorted({tuple(r.key) for r in keys.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()})
        marks = [F.struct(F.lit(order).cast("long").alias("order"), F.lit(i).cast("long").alias("id")) for order, i in pivots]
        counts = keys.agg(*[F.count_if(test) for mark in marks for test in (F.col("key") < mark, F.col("key") == mark)]).first()
        low, high, below = None, None, 0
        for mark, pivot, less, equal in zip(marks, pivots, counts[::2], counts[1::2]):
            if less < wanted <= less + equal:
                return pivot
            if less + equal < wanted:
                low, below = mark, less + equal
            elif high is None:
                high = mark
        if low is not None:
            keys = keys.where(F.col("key") > low)
        if high is not None:
            keys = keys.where(F.col("key") < high)
        wanted -= below


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with ``min_words`` or more, so that they resemble ``target`` (text).

    Returns doc_id, n_features, weight, score and rank for every row; the rank is null for rows that aren't
    drawn. Features are runs of 1 to ``longest`` words. A document's weight says how much likelier its
    features are in the target; random noise makes a draw of it. Of equal scores the smaller doc_id wins.

    Null texts have no features and a weight of 0. Rows without a doc_id are never drawn. Repeated rows count
    and can be drawn each. An empty table gives no rows; with an empty target common words weigh less.
    """
    shared_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weigh(docs, gain, longest, seed).checkpoint()
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    k = percent * scored.where(fit).count() // 100
    last = last_winner(scored.where(fit), k)
    if last is None:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    wins = F.coalesce(fit & (F.struct(-F.col("score"), "doc_id") <= F.struct(F.lit(last[0]).cast("long"), F.lit(last[1]).cast("long"))), F.lit(False))
    winners = global_positions(scored.where(wins).withColumn("order", -F.col("score")), ["order", "doc_id"], "rank")
    # Rows that repeat the last winner can reach beyond the number to draw.
    ranked = winners.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return (ranked.select("doc_id", "n_features", "weight", "score", "rank")
            .union(scored.where(~wins).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long"))))


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
