"""Unigram segmentation over a piece vocabulary: encoding by Viterbi over a double-array trie, and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import map_text, strings, table

SPACE = "▁"
#: No piece holds a marker after another character, so a segmentation never crosses these borders.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with log scores as a double-array trie over UTF-8 bytes.

    The child of state s by byte b is state ``base[s] + b`` if ``check`` of that is s; ``piece`` of a
    state is the id that ends there, or -1. ``model`` prepares texts as its file says; without one, spaces
    become markers and a marker goes in front.
    """

    text: list[bytes]
    score: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    model: sentencepiece.SentencePieceProcessor | None = None

    @property
    def lead(self) -> int:
        """How many markers go in front of a text."""
        return len(self.prepare(["a"])[0]) - 1

    def prepare(self, texts: list[str]) -> list[str]:
        """``texts`` with markers for spaces, in the form that is segmented."""
        return self.model.normalize(texts) if self.model else [SPACE + x.replace(" ", SPACE) if x else "" for x in texts]


def build_vocabulary(pieces: Sequence[tuple[str, float]], byte_ids: Sequence[int],
                     model: sentencepiece.SentencePieceProcessor | None = None) -> Vocabulary:
    """``pieces``: text and log score by id, with None as the text of control and byte pieces."""
    children: list[dict[int, int]] = [{}]
    ends = {0: -1}
    for number, (text, _) in enumerate(pieces):
        node = 0
        for byte in (text or "").encode():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        if text:
            ends[node] = number
    size = 2 * len(children) + 1024
    taken = bytearray(size)
    base, check, piece = np.zeros(size, np.int32), *(np.full(size, -1, np.int32) for _ in range(2))
    taken[0] = 1
    queue = [(0, 0)]
    for node, state in queue:
        piece[state] = ends.get(node, -1)
        if not (below := sorted(children[node])):
            continue
        free = taken.find(0, below[0] + 1)
        while any(taken[free - below[0] + byte] for byte in below[1:]):
            free = taken.find(0, free + 1)
        base[state] = free - below[0]
        for byte in below:
            taken[at := base[state] + byte] = 1
            check[at] = state
            queue.append((children[node][byte], int(at)))
    text = [(text or "").replace(SPACE, " ").encode() for text, _ in pieces]
    for byte, number in enumerate(byte_ids):
        text[number] = bytes([byte])
    return Vocabulary(text, np.array([score for _, score in pieces]), np.array(byte_ids, np.int32), base, check, piece, model)


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a model file, with log scores.

    A model of merged pairs holds each piece's negative rank in place of a score. Ranks follow
    frequency, so by Zipf's law the piece of rank r has a share in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
    scores = np.array([model.get_score(i) for i in ids], float)
    usual = [i for i in ids if i not in special]
    if (scores[usual] <= 0).all() and (scores[usual] % 1 == 0).all():
        share = 1 / (1 - scores[usual])
        scores[usual] = np.log(share / share.sum())
    return build_vocabulary([(None if i in special else model.id_to_piece(i), scores[i]) for i in ids],
                            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], model)


def _edges(vocabulary: Vocabulary, data: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, id) of every piece that stands in ``data`` from one of the places ``opens``, short ones first."""
    starts, state = opens, np.zeros(len(opens), np.int32)
    found, length = [], 0
    while len(starts):
        target = vocabulary.base[state] + data[starts + length]
        known = vocabulary.check[target] == state
        starts, state = starts[known], target[known]
        length += 1
        piece = vocabulary.piece[state]
        whole = piece >= 0
        found.append((starts[whole], starts[whole] + np.int32(length), piece[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def segment(vocabulary: Vocabulary, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The best-scoring ids of all ``chunks`` in a row, and how many each chunk has.

    The Viterbi pass runs over all chunks at once, one byte position after the other. A character
    that no piece spells counts as unknown, below the worst score, and becomes its bytes' pieces.
    """
    raw = [x.encode() for x in chunks]
    if not raw:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    sizes = np.array([len(x) for x in raw])
    data = np.frombuffer(b"\xff".join([*raw, b""]), np.uint8)  # a byte that no text has ends each chunk
    begins = (np.cumsum(sizes + 1) - sizes - 1).astype(np.int32)
    borders = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    opens = borders[data[borders] != 0xFF]
    start, end, piece = _edges(vocabulary, data, opens)
    closes = np.zeros(len(data), np.int32)
    closes[borders[:-1]] = borders[1:]
    spelt = np.zeros(len(data), bool)
    spelt[start[end == closes[start]]] = True
    unknown = opens[~spelt[opens]]
    start, end = np.append(unknown, start), np.append(closes[unknown], end)
    piece = np.append(np.full(len(unknown), -1, np.int32), piece)
    # Best path to each byte, by distance from the chunk's first one; of equal ones the longest last piece.
    step = end - np.repeat(begins, sizes + 1)[start]
    order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    score = np.append(vocabulary.score, vocabulary.score.min() - UNKNOWN_PENALTY)[piece]
    best = np.full(len(data), -np.inf)
    best[begins] = 0
    via = np.zeros(len(data), np.int32)
    bounds = np.append(0, np.cumsum(np.bincount(step, minlength=1)))
    for low, high in zip(bounds, bounds[1:]):
        ends = end[low:high]
        total = best[start[low:high]] + score[low:high]
        np.maximum.at(best, ends, total)
        top = np.flatnonzero(total == best[ends])
        via[ends[top]] = low + top
    # Back from the ends, all chunks at once.
    live = np.flatnonzero(sizes)
    at, chosen = (begins + sizes)[live], []
    while len(live):
        edge = via[at]
        at = start[edge]
        chosen.append((live, edge))
        more = at > begins[live]
        live, at = live[more], at[more]
    owner, edge = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.int32)), *chosen))
    order = np.argsort(start[edge])
    owner, edge = owner[order], edge[order]
    ids = piece[edge]
    width = np.where(ids >= 0, 1, end[edge] - start[edge])
    place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    ids, at = np.repeat(ids, width), np.repeat(start[edge], width) + place
    ids[ids < 0] = vocabulary.byte_ids[data[at[ids < 0]]]
    return ids, np.bincount(np.repeat(owner, width), minlength=len(chunks))


def encode(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, and how many each text has.

    Texts are prepared as the model file says, and each different chunk between markers is segmented
    once. An empty text has no ids.
    """
    chunks = [CHUNK.findall(x) for x in vocabulary.prepare(texts)]
    codes, unique = pd.factorize(np.array([c for row in chunks for c in row], object))
    ids, sizes = segment(vocabulary, unique.tolist())
    begins = np.cumsum(sizes) - sizes
    width = sizes[codes]
    place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    owner = np.repeat(np.arange(len(texts)), [len(row) for row in chunks])
    return ids[np.repeat(begins[codes], width) + place], np.bincount(owner, width, len(texts)).astype(np.int64)


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of ``ids``: markers are spaces, the one in front goes, byte pieces join to characters."""
    return b"".join(map(vocabulary.text.__getitem__, ids.tolist()))[vocabulary.lead:].decode(errors="replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` of each row of ``docs``: doc_id, ids, n_ids, n_bytes (ids that spell single bytes),
    and whether decoding the ids gives the text back.

    A text doesn't come back if it holds the marker, as markers read as spaces, or if the model file has
    its characters or spaces changed before it is segmented. A null
    text counts as empty and has no ids; repeated rows are encoded each; an empty table gives no rows.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = strings(batch.column("text"))
        ids, sizes = encode(vocabulary, texts)
        offsets = np.append(0, np.cumsum(sizes))
        spelt = np.append(0, np.cumsum(np.isin(ids, vocabulary.byte_ids)))
        back = [decode(vocabulary, ids[a:b]) == text for text, a, b in zip(texts, offsets, offsets[1:])]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
            "n_ids": pa.array(sizes, pa.int64()), "n_bytes": pa.array(np.diff(spelt[offsets]), pa.int64()),
            "round_trip": pa.array(back, pa.bool_())})

    return map_text(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                    "ids array<int>, n_ids long, n_bytes long, round_trip boolean", limit=6 << 20)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the 32,000-piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(table(spark, folder, "documents"), load_vocabulary(path))
