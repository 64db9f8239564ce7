"""Toxic texts, found by many weak voters whose accuracies and correlations are estimated together.

The voters are words and beginnings of words that make up some share of a text. A label model weighs
them, and a linear classifier learns from its posterior labels, which correct wrong given ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, strings, table

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that serve as patterns, such as "hat*".
BEGINNINGS = range(3, 8)
#: A voter is a term together with the share of a text's words from which on it votes for toxic.
SHARES = (0.0, 0.003, 0.01)
#: The log likelihood ratio that a voter needs. By chance one in a million terms has it.
EVIDENCE = 14.0
#: How many words a task remembers the terms of.
REMEMBERED = 300_000


def terms_of(word: str) -> list[str]:
    """The lexicon entry and the patterns that ``word`` matches."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def _candidates(text: str) -> list[tuple[str, int]]:
    """Each term of ``text`` with the highest level at which it would vote; the level counts up ``SHARES``."""
    words = WORD.findall(text.lower())
    found = Counter()
    for word, n in Counter(words).items():
        for term in terms_of(word):
            found[term] += n
    limits = [share * len(words) for share in SHARES]
    return [(term, bisect_right(limits, n) - 1) for term, n in found.items()]


def find_voters(rows: DataFrame, n_voters: int) -> list[tuple[str, int]]:
    """The ``n_voters`` terms and levels that tell toxic texts from others best, over all ``rows`` (text, toxic)."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter((*vote, toxic) for text, toxic in zip(strings(batch.column("text")), batch.column("toxic").to_pylist())
                        for vote in _candidates(text))
        term, level, toxic = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(term, pa.string()), pa.array(level, pa.int32()), pa.array(toxic, pa.int32()),
                                           pa.array(found.values(), pa.int64())], ["term", "level", "toxic", "n"])

    sizes = rows.selectExpr("count_if(toxic = 1)", "count_if(toxic = 0)").first()
    counts = map_text(rows.select("text", "toxic"), count, "term string, level int, toxic int, n long")
    counts = counts.select("term", F.explode(F.sequence(F.lit(0), "level")).alias("level"), "toxic", "n").groupBy("term", "level").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("good"))
    # How much likelier the labels of a term's texts are at their own rate of toxic ones than at the rate of all.
    share, prior = (F.col("bad") + 0.5) / (F.col("bad") + F.col("good") + 1), (sizes[0] + 0.5) / (sum(sizes) + 1)
    gain = F.when(share > prior, F.col("bad") * F.log(share / prior) + F.col("good") * F.log((1 - share) / (1 - prior)))
    strong = counts.withColumn("gain", gain).where(F.col("gain") >= EVIDENCE)
    # Beginnings of one word that make the same texts vote are one voter, named by the longest of them.
    apart = strong.groupBy("gain", "bad", F.substring("term", 1, BEGINNINGS[0])).agg(
        F.max(F.struct(F.length("term"), "term", "level")).alias("voter"))
    return [(r.term, r.level) for r in apart.orderBy(F.desc("gain"), "voter").limit(n_voters).select("voter.*").collect()]


class Ballot:
    """The votes of a fixed list of voters on a text."""

    def __init__(self, voters: list[tuple[str, int]]):
        self.places: dict[str, list[tuple[int, float]]] = {}
        for place, (term, level) in enumerate(voters):
            self.places.setdefault(term, []).append((place, SHARES[level]))
        self.size, self.remembered = len(voters), {}

    def votes(self, text: str) -> np.ndarray:
        """1 for each voter that calls ``text`` toxic, and last the share of its words that are terms, up to a twentieth, times 20."""
        words = WORD.findall(text.lower())
        votes, found, hits = np.zeros(self.size + 1), Counter(), 0
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        for word in words:
            terms = self.remembered.get(word)
            if terms is None:
                terms = self.remembered[word] = [x for x in terms_of(word) if x in self.places]
            if terms:
                hits += 1
                found.update(terms)
        for term, n in found.items():
            for place, share in self.places[term]:
                votes[place] = n >= share * len(words)
        votes[-1] = min(20 * hits / max(len(words), 1), 1)
        return votes


def _chances(votes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed chances of each vote, and of each two votes (no-no, no-yes, yes-no, yes-yes), over weighted texts."""
    total = weight.sum() + 2
    one = (weight @ votes + 1) / total
    both = (votes.T * weight @ votes + 2 * np.outer(one, one)) / total
    both[np.diag_indices(len(one))] = one
    no = 1 - one
    pairs = np.stack([1 - one[:, None] - one + both, one - both, one[:, None] - both, both])
    return np.stack([no, one]), np.clip(pairs, 1e-9, None)


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 2, accuracy: float = 0.95) -> np.ndarray:
    """The chance that each text is toxic, from its votes and its given label, which is one more vote.

    Expectation maximisation of a latent class that starts from the given labels, taken to be right with
    ``accuracy``. Within a class, each voter depends on one other, in the tree of the strongest correlations,
    so voters that repeat each other count once. A given label that the votes contradict is overruled. Many
    rounds would follow the votes alone, which can turn one language's terms into a class of their own.
    """
    votes = votes.astype(float)
    of_given = np.where(given == 1, 1, -1) * np.log(accuracy / (1 - accuracy))
    chance = 1 / (1 + np.exp(-of_given))
    for _ in range(rounds):
        prior = (chance.sum() + 1) / (len(chance) + 2)
        models = [_chances(votes, 1 - chance), _chances(votes, chance)]
        shared = sum(p * (pairs * np.log(pairs / np.stack([one[i][:, None] * one[j] for i in (0, 1) for j in (0, 1)]))).sum(0)
                     for p, (one, pairs) in zip((1 - prior, prior), models))
        log_odds = of_given + np.log(prior / (1 - prior)) + np.log(models[1][0] / models[0][0])[votes[:, 0].astype(int), 0]
        # Grow the tree from the first voter by the strongest link to one that isn't in it yet.
        strength, parent = shared[0].copy(), np.zeros(votes.shape[1], int)
        strength[0] = -np.inf
        for _ in range(votes.shape[1] - 1):
            new = int(np.argmax(strength))
            old = parent[new]
            clean, toxic = (pairs[:, old, new] / one[[0, 0, 1, 1], old] for one, pairs in models)
            log_odds += np.log(toxic / clean)[(2 * votes[:, old] + votes[:, new]).astype(int)]
            closer = (shared[new] > strength) & (strength > -np.inf)
            parent[closer], strength = new, np.where(closer, shared[new], strength)
            strength[new] = -np.inf
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


def train_linear(features: np.ndarray, chance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve through ``chance``, by Newton steps; the last one is the constant."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design.T * (p * (1 - p) + 1e-6)) @ design + np.diag(penalty)
        weights += np.linalg.solve(curve, design.T @ (chance - p) - penalty * weights)
    return weights


@dataclass(frozen=True)
class Model:
    """The voters, and their weights in the classifier, followed by those of the share of terms and the constant."""

    voters: list[tuple[str, int]]
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, n_voters: int = 256) -> Model:
    """Find voters in the texts of ``docs`` whose ``toxic`` in ``labels`` is 0 or 1, and learn to weigh them.

    At most ``max_docs`` labelled texts are used, chosen by a hash of their id. One short row of votes for each
    comes to the driver, however long the text is. Without toxic labels every text is scored as clean.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    voters = find_voters(chosen, n_voters)
    ballot = Ballot(voters)

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = [ballot.votes(text).astype(np.float32).tobytes() for text in strings(batch.column("text"))]
        return pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "votes": pa.array(votes, pa.binary())})

    rows = map_text(chosen, vote, "toxic int, votes binary").toArrow().sort_by([("toxic", "ascending"), ("votes", "ascending")])
    given = rows["toxic"].to_numpy()
    if not voters:
        return Model([], np.array([0.0, -3.0]))
    features = np.frombuffer(b"".join(rows["votes"].to_pylist()), np.float32).reshape(len(given), -1).astype(float)
    return Model(voters, train_linear(features, label_model(features[:, :-1], given)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of each row of ``docs``, by its whole text alone.

    Null and empty texts have no votes and score as clean. Repeated rows are scored each; an empty table
    gives no rows.
    """
    ballot = Ballot(model.voters)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = np.array([ballot.votes(text) for text in strings(batch.column("text"))])
        odds = np.clip(votes @ model.weights[:-1] + model.weights[-1], -30, 30)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-odds)))})

    return map_text(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training, a fifth of all."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels").where(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
