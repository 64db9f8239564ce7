"""Quality of texts from a linear-chain conditional random field over their lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, table, utf8, word_hashes

#: What is measured of each line; the same of the lines before and after it follows, and a constant.
MEASURES = ("log_length", "upper", "digits", "spaces", "marks", "signs", "bars", "other_scripts", "mean_word", "same_word", "repeated", "empty")
N_FEATURES = 3 * len(MEASURES) + 1

_BYTES = np.arange(256)
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "spaces": np.isin(_BYTES, list(b" \t\r\v\f")),
    "marks": np.isin(_BYTES, list(b".,;:'\"()-?!")),
    "signs": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~!")),
    "bars": _BYTES == 124,
    "other_scripts": _BYTES >= 128,
}
_IN_WORD = ~np.isin(_BYTES, list(b" \t\r\n\v\f"))
_IN_LINE = _BYTES != 10


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, the text it belongs to and its length in bytes; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    owner = np.repeat(np.arange(len(offsets) - 1), np.bincount(np.searchsorted(offsets, breaks, side="right") - 1, minlength=len(offsets) - 1) + 1)
    length = ends - starts
    size = np.maximum(length, 1)
    columns = {"log_length": np.log1p(length) / 5, "empty": length == 0}
    for name, members in CLASSES.items():
        upto = np.append(0, np.cumsum(members[data], dtype=np.int64))
        columns[name] = (upto[ends] - upto[starts]) / size
    columns["mean_word"] = np.log1p(length / (1 + columns["spaces"] * size)) / 3
    # Words that say the word before them again.
    words, line = word_hashes(data, np.append(starts, len(data)), _IN_WORD)
    again = line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])]
    columns["same_word"] = np.bincount(again, minlength=len(length)) / np.maximum(1, np.bincount(line, minlength=len(length)))
    # A line is repeated if its text already has or will have it again.
    hashes, _ = word_hashes(data, offsets, _IN_LINE)
    value = np.zeros(len(length), np.uint64)
    value[length > 0] = hashes
    _, which, times = np.unique(value ^ (owner.astype(np.uint64) << np.uint64(40)), return_inverse=True, return_counts=True)
    columns["repeated"] = (times[which] > 1) & (length > 0)
    own = np.stack([columns[name] for name in MEASURES], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = owner[1:] == owner[:-1]
    before[1:][inner] = own[:-1][inner]
    after[:-1][inner] = own[1:][inner]
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1), owner, length


@dataclass(frozen=True)
class Model:
    """``weights`` score a line as good; ``moves`` are log potentials of (bad, good) after (bad, good);
    ``scale`` and ``shift`` turn the mean marginal of a text into its score."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0


def _chains(owner: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each place in a chain the lines that stand there, over all chains long enough, the longest first."""
    sizes = np.bincount(owner)
    first = (np.cumsum(sizes) - sizes)[order := np.argsort(-sizes, kind="stable")]
    reach = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    return [first[:n] + place for place, n in enumerate(reach)], sizes


def messages(model: Model, score: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Odds of good against bad that reach each line from the lines before it and from those after it."""
    (bb, bg), (gb, gg) = np.exp(model.moves)
    own = np.exp(np.clip(score, -30, 30))
    forward, backward = np.ones(len(score)), np.ones(len(score))
    for before, here in zip(steps, steps[1:]):
        odds = np.clip(forward[before[:len(here)]] * own[before[:len(here)]], 1e-200, 1e200)
        forward[here] = (bg + gg * odds) / (bb + gb * odds)
    for here, after in zip(steps[-2::-1], steps[:0:-1]):
        odds = np.clip(backward[after] * own[after], 1e-200, 1e200)
        backward[here[:len(after)]] = (gb + gg * odds) / (bb + bg * odds)
    return forward, backward


def marginals(model: Model, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The probability that each line is good, given all lines of its text."""
    score = features @ model.weights
    forward, backward = messages(model, score, _chains(owner)[0])
    odds = np.clip(score, -30, 30) + np.log(forward) + np.log(backward)
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def _mean(good: np.ndarray, owner: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Mean over the lines of each text, by their length."""
    weight = length + 1.0
    return np.bincount(owner, good * weight, n) / np.bincount(owner, weight, n)


def train(features: np.ndarray, owner: np.ndarray, length: np.ndarray, labels: np.ndarray, rounds: int = 300) -> Model:
    """Fit the field to lines that carry their text's label, by gradient steps on the likelihood."""
    truth = labels[owner].astype(float)
    # Each text weighs the same, whatever its number of lines.
    weigh = 1 / len(labels) / np.bincount(owner, minlength=len(labels))[owner]
    steps, _ = _chains(owner)
    linked = np.flatnonzero(owner[1:] == owner[:-1])
    x = np.concatenate([np.zeros(features.shape[1]), np.zeros(4)])
    first, second = np.zeros_like(x), np.zeros_like(x)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[linked].astype(int), truth[linked + 1].astype(int)), weigh[linked])
    for turn in range(1, rounds + 1):
        model = Model(x[:-4], x[-4:].reshape(2, 2))
        score = features @ model.weights
        forward, backward = messages(model, score, steps)
        own = np.exp(np.clip(score, -30, 30))
        good = 1 / (1 + 1 / np.clip(forward * own * backward, 1e-200, 1e200))
        gradient = features.T @ (weigh * (truth - good)) - 1e-4 * model.weights
        left = np.clip((forward * own)[linked], 1e-100, 1e100)
        right = np.clip((backward * own)[linked + 1], 1e-100, 1e100)
        (bb, bg), (gb, gg) = np.exp(model.moves)
        joint = np.stack([bb + 0 * left, bg * right, gb * left, gg * left * right])
        expected = (joint / joint.sum(0)) @ weigh[linked]
        gradient = np.append(gradient, seen.ravel() - expected - 1e-2 * model.moves.ravel())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        x += 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    model = Model(x[:-4], x[-4:].reshape(2, 2))
    mean = _mean(marginals(model, features, owner), owner, length, len(labels))
    scale, shift = _logistic(mean, labels)
    return Model(model.weights, model.moves, scale, shift)


def _logistic(value: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve through ``labels``, by Newton steps with a small ridge."""
    design = np.stack([value - 0.5, np.ones(len(value))], axis=1)
    x = np.array([4.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ x))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1
        x += np.linalg.solve(curve, design.T @ (labels - p) - 0.1 * (x - [4.0, 0.0]))
    return float(x[0]), float(x[1])


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> Model:
    """Train on the texts of ``docs`` whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_docs`` labelled texts are used, chosen by a hash of their id; their lines' features,
    not their texts, come to the driver. Without labels of both kinds every text is scored as good.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, owner, length = line_features(*utf8(batch.column("text")))
        cuts = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(length) + 1) * N_FEATURES, pa.int32()), pa.array(features.ravel()))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "quality": batch.column("quality").cast(pa.int32()),
                                           "features": pa.ListArray.from_arrays(cuts, flat),
                                           "length": pa.ListArray.from_arrays(cuts, pa.array(length, pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_text(chosen, measure, f"doc_id {kind}, quality int, features array<array<float>>, length array<long>").toArrow().sort_by("doc_id")
    quality = rows["quality"].to_numpy()
    if len(set(quality)) < 2:
        return Model(np.zeros(N_FEATURES), np.zeros((2, 2)), 0.0, 1.0)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows["length"]])
    features = rows["features"].combine_chunks().flatten().flatten().to_numpy().reshape(-1, N_FEATURES)
    return train(features, owner, rows["length"].combine_chunks().flatten().to_numpy(), quality)


def _scores(batch: pa.RecordBatch, model: Model) -> np.ndarray:
    features, owner, length = line_features(*utf8(batch.column("text")))
    mean = _mean(marginals(model, features, owner), owner, length, batch.num_rows)
    return 1 / (1 + np.exp(-(model.scale * (mean - 0.5) + model.shift)))


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    return map_text(docs, lambda batch: batch.filter(pa.array(_scores(batch, model) >= least)), docs.schema, limit=6 << 20)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row of ``docs``, by its text alone.

    A line's probability of being good counts by the line's length. A null or empty text is one empty
    line and scores as such. Repeated rows are scored each; an empty table gives no rows.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(_scores(batch, model))})

    return map_text(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double", limit=6 << 20)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training, a third of all."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels").where(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
