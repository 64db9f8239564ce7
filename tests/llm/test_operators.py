"""Corpus operators against brute-force versions, round trips and held-out labels; all rows are made up unless read from the test tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import (caps, components, digests, licenses, line_quality, minhash_forest, packing, page_text, pii, repeats,
                          unigram)
from shoplens.llm.common import table

BASE = "The quick fox ran over seven hills, and then it slept under an old tree near the river bank. " * 3
TEXTS = [None, "", " ", "\n\n", "word", "é", BASE, BASE, BASE.replace("seven", "eight"), BASE + "One more sentence stands here.",
         "x" * 60_000, "a b " * 20_000, "🙂" * 40, "MIT License, under the MIT license. Apache License, Version 2.0!",
         "Mail me: jo.doe+x@mail.example.org or call +1 (555) 123-4567, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25."]
SCHEMA = "doc_id long, text string, lang string, score double, kept boolean, n_chars int"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts in a table with columns that also name results."""
    return spark.createDataFrame([(i, t, None, None, None, len(t or "")) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return table(spark, small_dir, "documents")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_pieces_give_the_text_back_and_score_best(odd):
    vocabulary = unigram.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r.round_trip for r in unigram.encode_texts(odd, vocabulary).collect())
    small = unigram.build_vocabulary([(None, 0.0)] * 256 + [("▁", -2.0), ("a", -1.0), ("b", -1.5), ("ab", -2.0), ("▁a", -1.2), ("ba", -3.0)], range(256))

    def best(raw: str) -> float:
        pieces = {small.text[i].decode(): small.score[i] for i in range(256, 262)}
        total = [0.0] + [-np.inf] * len(raw)
        for end in range(1, len(raw) + 1):
            total[end] = max(total[s] + pieces[raw[s:end]] for s in range(end) if raw[s:end] in pieces)
        return total[-1]

    for text in ("ab", "abba", "b a ab", "baab  ab"):
        ids, _ = unigram.encode(small, [text])
        assert small.score[ids].sum() == pytest.approx(best(" " + text)) and unigram.decode(small, ids) == text


def test_texts_are_prepared_as_the_model_file_says():
    """A small model written by hand, with the library's usual preparation of texts."""
    usual = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto.FromString(usual.serialized_model_proto())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(f"<0x{x:02X}>", 0, 6) for x in range(256)]]
    own = [(x, -1.37 * k - 1.5, 1) for k, x in enumerate(["▁", "fi", "▁a", "a", "ve", "b", "f", "i", "ab", "v", "▁ab", "e", "1"])]
    del model.pieces[:]
    for piece, score, kind in kinds + own:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "small.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), unigram.load_vocabulary(path)
    for text in ("  ﬁve  a ", "ab\nab", "", " ", "①a ｆ", "é abba", "five ab a"):
        ids, _ = unigram.encode(vocabulary, [text])
        assert ids.tolist() == library.encode(text) and unigram.decode(vocabulary, ids) == library.decode(ids.tolist())


def test_personal_data_equals_plain_patterns(odd, documents):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")),
                "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    for docs in (odd, documents):
        texts = texts_of(docs)
        for row in pii.personal_data(docs).collect():
            found = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(patterns.items())
                           for m in re.finditer(p, texts[row.doc_id]) if valid(kind, m[0]))
            assert row.base_spans == ",".join(x[2] for x in found)
    assert pii.redact("a@b.cd!", pii.find_spans("a@b.cd!")) == "<EMAIL>!"


def test_every_token_lies_in_one_sequence(odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(odd, packing.byte_level()).toPandas()
    for doc, text in texts_of(odd).items():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert [i for ids in own.ids for i in ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own.itertuples())
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 2048
    added = odd.sparkSession.createDataFrame([(1, "a<|endoftext|> b")], "doc_id long, text string")
    assert packing.pack(added, packing.byte_level()).first().ids == [*tokenizer.encode("a<|endoftext|> b").ids, 1]
    tight = packing.pack(odd, packing.byte_level(), packing.Limits(64, 2, 40)).toPandas().groupby("sequence_id")
    assert tight.length.sum().max() <= 64 and tight.size().max() <= 2 and tight.loss_tokens.sum().max() <= 40


def test_prompts_bear_no_loss_and_little_is_padded(spark):
    words = spark.range(600).selectExpr("id as doc_id", "repeat('word ', cast(5 + id * 7 % 900 as int)) as text", "cast(id % 3 * 50 as int) as asked").coalesce(1)
    pieces = packing.pack(words, packing.byte_level(), packing.Limits(2048, 64, 2000), "asked").toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in words.limit(9).collect():
        own = pieces[pieces.doc_id == row.doc_id]
        assert own.loss_tokens.sum() == own.doc_tokens.iloc[0] - len(tokenizer.encode(row.text[:row.asked]).ids)
    sums = pieces.groupby("sequence_id")[["length", "loss_tokens"]].sum()
    assert sums.loss_tokens.max() <= 2000 and sums.length.sum() > 0.96 * 2048 * len(sums)


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal((40, 16))
    rows = [[float(v) for v in centre[i % 40] + 0.03 * rng.standard_normal(16)] for i in range(160)]
    rows += [rows[0], None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [1.0, 2.0]]
    got = {r.vec_id: r for r in caps.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    unit = np.array(rows[:161]) / np.linalg.norm(rows[:161], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert len(got) == len(rows) and all(got[i].n_links == near[i].sum() - 1 for i in range(161))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(161, len(rows)))


def test_close_pairs_share_a_cap_at_every_size():
    rng = np.random.default_rng(4)
    for rows in (2_000, 1_000_000):
        filters = caps.make_filters(64, rows, 0.95)
        a, b = rng.standard_normal((2, 1500, 64)) * np.repeat([1, 0.1], 32)  # most of the weight in one half
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        found = set()
        for start in range(0, 1500, 100):
            one, two = (set(zip(*(x.tolist() for x in filters.decode(v[start:start + 100])))) for v in (a, b))
            found |= {start + row for row, _ in one & two}
        assert len(found) >= 1492


def test_embeddings_of_every_length_are_compared(spark):
    rows = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [3.0, -1.0, 0.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.01], [5.0], [1.0] * 4]
    got = caps.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 2, 3), (4, 2, 3), (5, 2, 3), (6, 0, 6), (7, 0, 7)]


def test_page_text():
    model = page_text.train()
    page = ("<body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, as all do.</div><article><h1>A title</h1>"
            "<p>First&nbsp;text &amp; <b>bold</b>,\n here it is.<p>Second one, with more words.</article>"
            "<div class=comments><p>I disagree with this, strongly.</p></div><script>var p='<p>';</script><footer>(c) us</footer>")
    assert page_text.main_text(model, page) == "A title First text & bold, here it is. Second one, with more words."
    assert page_text.main_text(model, "") == "" and page_text.main_text(model, "<div>" * 5000) == ""


def test_digests(odd, documents):
    for docs in (odd, documents):
        texts = sorted(texts_of(docs).items(), reverse=True)
        got = {r.doc_id: r for r in digests.fingerprint_neighbours(docs).collect()}
        assert len(got) == len(texts)
        same = {}
        for (doc, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
            third = len(text) // 3
            assert got[doc].edited_sha256 == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()
            assert same.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint
            assert 0 <= got[doc].near_next <= 1 and (text != after or got[doc].near_next == 1)
    assert np.mean([r.near_edited > r.near_next for r in got.values()]) > 0.9


def test_licenses_equal_a_word_scan(odd, documents):
    for docs in (odd, documents):
        texts = texts_of(docs)
        for row in licenses.license_report(docs).collect():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
            found = [(at, label) for phrase, label in licenses.PHRASES for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
            assert (row.n_words, row.n_base, row.first_word) == (len(words), len(found), min((x[0] for x in found), default=None))
            assert row.base_labels == ",".join(sorted({x[1] for x in found}))


def test_notices_in_repeated_rows_and_under_one_id(spark):
    """Made-up rows: a repeated one, two texts under one id, and one without an id."""
    rows = [(1, "Under the MIT license."), (1, "Under the MIT license."), (2, "a cc by nc b cc by nc"), (2, "nothing of the kind"),
            (None, "see Apache License, Version 2"), (None, None)]
    got = licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, r.base_labels) for r in got) == [
        (0, 0, 0, ""), (0, 5, 1, "apache-2"), (1, 4, 1, "mit"), (1, 4, 1, "mit"), (2, 4, 0, ""), (2, 8, 2, "cc-by-nc")]


def test_quality_on_held_out_labels(spark, odd, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    scores = line_quality.score_documents(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert (scores.predicted == scores.quality).mean() > 0.95
    blank = line_quality.fit(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in line_quality.score_texts(odd, blank).collect())


def shown(html):
    page = page_text.parse(html)
    return [(page.elements[at].tag, "".join(parts)) for at, parts in page.text if "".join(parts).strip()]


def test_silent_elements_end_without_an_end_tag():
    assert shown("<html><head><title>T</title><meta charset=utf-8><body><p>one") == [("p", "one")]
    assert shown("<div><p hidden>no<b>no<p>one</div><p>two") == [("p", "one"), ("p", "two")]
    assert shown("<ul><li style='display: none'>no<ul><li>no</ul>no<li>one</ul>two") == [("li", "one"), ("page", "two")]
    assert shown("<div><p>one<span hidden>no<span>no</span>no</div>two") == [("p", "one"), ("page", "two")]
    assert shown("<p>one <span hidden>no <span>no</span> no</span>more<object></p>no</object> still") == [("p", "one more still")]


def test_end_tags_close_elements_however_deep():
    assert shown("<nav>" + "<div>" * 500 + "menu</nav>text") == [("div", "menu"), ("page", "text")]


def test_every_edited_copy_is_joined_to_its_original(spark):
    """Made-up texts: each copy is 0.83 like the original and about 0.7 like any other copy."""
    rng = np.random.default_rng(2)
    rows = [(0, " ".join(f"w{k}" for k in range(2000)))]
    for doc in range(1, 301):
        changed = set(rng.choice(2000, 180, replace=False).tolist())
        rows.append((doc, " ".join(f"c{doc}x{k}" if k in changed else f"w{k}" for k in range(2000))))
    got = minhash_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n_words=1).collect()
    assert len(got) == 301 and {r.component_id for r in got} == {0}


def test_near_duplicates_equal_all_pairs(odd, documents):
    for docs, n_words in ((odd, 2), (documents, 2), (documents, 5)):
        sets = {}
        for doc, text in texts_of(docs).items():
            words = text.encode().lower().split()
            sets[doc] = set(zip(*[words[k:] for k in range(n_words)])) or ({tuple(words)} if words else set())
        group = {doc: doc for doc in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {doc: low if of == high else of for doc, of in group.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_forest.near_duplicates(docs, n_words).collect()}
        assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("bucket_bytes", [repeats.BUCKET_BYTES, 4])
def test_repeats_equal_a_scan_of_all_strings(odd, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    first, expected = {}, {}
    for doc, text in sorted(texts_of(odd).items()):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], doc) < doc:
                gone[at:at + 50] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc] = (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(odd).collect()} == expected


def test_repeats_between_texts_under_one_id(spark):
    """Made-up rows: neither text of an id is earlier than the other, and each loses its own strings only."""
    one, two, three = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, one), (2, two + one), (2, three), (2, three + two), (2, three), (3, two), (4, one), (4, two[:60]), (-5, three[:70])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got) == sorted(
        (doc, len(text), gone) for (doc, text), gone in zip(rows, [0, len(one), 70, 70, 70, len(two), len(one), 60, 0]))
    assert all(r.row.doc_id == r.doc_id for r in got)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert got == {**{i: 1 for i in range(2, 41)}, 101: 100}


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    for function in (pii.personal_data, licenses.license_report, minhash_forest.near_duplicates, repeats.remove_repeats, digests.fingerprint_neighbours,
                     lambda docs: packing.pack(docs, packing.byte_level())):
        assert function(none).isEmpty()
    assert caps.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_pipeline_stages_keep_columns(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).checkpoint()
        assert after.schema.names == docs.schema.names and 0 < after.count() <= docs.count()
        docs = after
    assert not corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).isEmpty()
