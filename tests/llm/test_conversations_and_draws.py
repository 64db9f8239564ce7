"""The conversation trie, weighted draws and toxicity scores against plain versions; texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import prefix_trie, resampling, toxicity
from shoplens.llm.common import table

CHATS = "conv_id long, turn long, role string, text string, n_convs string, node long"


def plain_trie(conversations: dict) -> set:
    """Every node by listing all beginnings of all conversations."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below[n], hashlib.sha256(ends(n).encode()).hexdigest())
            for n, m in members.items()}


@pytest.mark.parametrize("pieces", [1, 65_536])
def test_trie_of_odd_conversations(spark, monkeypatch, pieces):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", pieces)
    rng = np.random.default_rng(8)
    turn = lambda: (["user", "assistant", None][rng.integers(3)], ["a", "bb", "ccc", None, "", "é🙂"][rng.integers(6)])
    shared = tuple(turn() for _ in range(11))
    chats = {c: shared[:rng.integers(12)] + tuple(turn() for _ in range(rng.integers(3))) for c in range(80)}
    chats |= {c: shared for c in range(100, 160)} | {200: tuple(turn() for _ in range(300))}
    chats = {c: turns for c, turns in chats.items() if turns}
    rows = [(c, None if i == 0 else i, role, text, "x", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    got = prefix_trie.build_trie(spark.createDataFrame([*rows, (None, 1, "user", "x", None, None)], CHATS).repartition(5)).collect()
    plain = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in chats.items()}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(plain)


def test_shared_openings_equal_a_plain_version(spark, small_dir):
    chats = table(spark, small_dir, "conversations")
    extra = spark.createDataFrame([(c, 1, "user", "only") for c in range(770, 780)] + [(778, 2, "user", "x")], chats.schema)
    own = defaultdict(list)
    for r in sorted(chats.union(extra).collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        own[r.conv_id].append((r.role or "", r.text or ""))
    changed = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        changed[conv] = tuple(own.get(conv - conv % 100, [])[:h] + turns[h:])
    got = prefix_trie.prefix_trie(prefix_trie.share_openings(prefix_trie.turn_digests(chats.union(extra)))).collect()
    assert {tuple(r) for r in got} == plain_trie(changed)
    assert () in changed.values()


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], CHATS)).collect() == []


def plain_draw(docs, target, percent, min_words, longest, seed):
    def runs(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s, t = (Counter(bucket(x) for text in texts for x in runs(text)[0]) for texts in ([text for _, text in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for doc, text in docs:
        found, n = runs(text)
        weight = sum(gain(bucket(x)) for x in found)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    fit = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("percent,longest", [(30, 1), (100, 2), (0, 1)])
def test_draws_equal_a_plain_version(spark, percent, longest):
    rng = np.random.default_rng(4)
    text = lambda: " ".join(rng.choice(["Ash", "oak,", "élm", "fir-x", "9", "yew z", "\n"], rng.integers(40)))
    docs = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "oak " * 30_000)] + [(303, "oak elm " * 9)] * 40
    target = ["oak oak élm", None, "9 fir"]
    frame = spark.createDataFrame([(*d, None, 7) for d in docs], "doc_id long, text string, score string, rank int").repartition(4)
    got = resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"), percent, 5, longest, 11)
    assert sorted(map(tuple, got.collect()), key=str) == plain_draw(docs, target, percent, 5, longest, 11)


def test_draws_from_rows_without_ids_and_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).collect() == []
    row = resampling.resample(spark.createDataFrame([(None, "a " * 50)], empty.schema), empty, percent=100).first()
    assert row.n_features == 50 and row.score is None and row["rank"] is None


def test_toxic_texts_are_found_in_held_out_labels(spark):
    rng = np.random.default_rng(6)
    words = [f"{a}{b}{c}" for a in ("ta", "ke", "lo", "mi") for b in ("ra", "no", "si") for c in ("", "n", "ve")]
    rude = ["zonk", "blarg"] + [f"grumf{x}" for x in ("en", "et", "ing", "o")]
    rows = []
    for i in range(900):
        toxic = i % 4 == 0
        text = list(rng.choice(words, rng.integers(20, 120)))
        for _ in range(int(toxic) * max(3, len(text) // 20)):
            text.insert(int(rng.integers(len(text))), str(rng.choice(rude)))
        # One in twenty labels is wrong.
        rows.append((i, " ".join(text), int(toxic != (i % 20 == 7)), toxic))
    rows += [(900, None, 0, False), (901, "", 0, False), (902, "🙂 " * 20_000, None, False), (903, "ZONK blarg grumfen grumfo zonk", None, True)]
    docs = spark.createDataFrame([(i, t, None) for i, t, _, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, label) for i, _, label, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    scored = {r.doc_id: r.score for r in toxicity.score_texts(docs.union(docs.limit(3)), model).collect()}
    right = [(scored[i] >= 0.5) == toxic for i, _, _, toxic in rows]
    assert np.mean(right) > 0.98 and all(right[-4:])
    assert toxicity.score_texts(docs.limit(0), model).collect() == []


def test_labels_that_the_votes_contradict_are_corrected():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    one = rng.random(4000) < np.where(truth, 0.8, 0.02)
    votes = np.column_stack([one, one, one, *(rng.random(4000) < np.where(truth, 0.7, 0.03) for _ in range(6))])
    given = np.where(rng.random(4000) < 0.05, ~truth, truth).astype(int)
    chance = toxicity.label_model(votes, given)
    assert ((chance > 0.5) == truth).mean() > 0.99 > 0.96 > (given == truth).mean()
    # Copies of a voter add nothing.
    assert np.abs(chance - toxicity.label_model(votes[:, 2:], given)).max() < 0.1


def test_without_toxic_labels_every_text_is_clean(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score_texts(docs, model).where(F.col("score") < 0.5).count() == 1
