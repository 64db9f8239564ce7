"""Packing of tokenized texts into fixed-length training sequences, as vector bin packing."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import slices, strings, table

#: How the rank file's vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 1


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most: tokens, segments (pieces) and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Piece:
    doc: int
    start: int
    ids: np.ndarray
    doc_tokens: int
    prompt: int

    def loss(self) -> int:
        """Tokens after the document's prompt."""
        return len(self.ids) - min(len(self.ids), max(0, self.prompt - self.start))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:at], self.doc_tokens, self.prompt),
                Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens, self.prompt))


@cache
def encoding(folder: str, name: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of the rank file ``name``.tiktoken, with the added tokens of ``name``.json."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Packer:
    """Fills sequences from a pool of waiting pieces.

    A sequence takes, time and again, the piece whose demand has the largest dot product with the room
    left (tokens, segments, loss-bearing tokens, each as a share of its limit). When none fits, the
    longest waiting piece is cut to fill the rest, so only the limits on segments and loss and the
    last sequence of a task leave padding. The pool is bounded, whatever the size of the input.
    """

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 512) -> None:
        self.limit = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence, self.pool, self.waiting = first_sequence, pool, []

    def add(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        """Take a piece; yield (piece, sequence, offset) for what is placed by now."""
        size = int(min(self.limit[0], self.limit[2]))
        while len(piece.ids) > size:
            full, piece = piece.cut(size)
            yield full, self.sequence, 0
            self.sequence += 1
        self.waiting.append(piece)
        if len(self.waiting) >= self.pool:
            yield from self.fill(self.pool // 2)

    def fill(self, leave: int = 0) -> Iterator[tuple[Piece, int, int]]:
        """Pack until at most ``leave`` pieces wait."""
        while len(self.waiting) > leave:
            demand = np.array([(len(p.ids), 1, p.loss()) for p in self.waiting], float)
            left, offset = self.limit.copy(), 0
            open_ = np.ones(len(demand), bool)
            while True:
                fits = open_ & (demand <= left).all(1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, (demand / self.limit) @ (left / self.limit), -1)))
                    piece = self.waiting[at]
                    open_[at] = False
                elif (room := int(min(left[0], left[2]))) > 0 and left[1] >= 1 and open_.any():
                    at = int(np.argmax(np.where(open_, demand[:, 0], -1)))
                    piece, self.waiting[at] = self.waiting[at].cut(room)
                    demand[at] = len(self.waiting[at].ids), 1, self.waiting[at].loss()
                else:
                    break
                yield piece, self.sequence, offset
                offset += len(piece.ids)
                left -= (len(piece.ids), 1, piece.loss())
            self.waiting = [p for p, still in zip(self.waiting, open_) if still]
            self.sequence += 1


def _rows(placed: list[tuple[Piece, int, int]], id_type: pa.DataType) -> pa.RecordBatch:
    longs = {"start": [p.start for p, _, _ in placed], "length": [len(p.ids) for p, _, _ in placed],
             "ids_crc32": [zlib.crc32(p.ids.astype("<u4").tobytes()) for p, _, _ in placed],
             "doc_tokens": [p.doc_tokens for p, _, _ in placed], "loss_tokens": [p.loss() for p, _, _ in placed],
             "sequence_id": [s for _, s, _ in placed], "offset": [o for _, _, o in placed]}
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([p.doc for p, _, _ in placed], id_type),
        **{k: pa.array(v, pa.int64()) for k, v in longs.items()},
        "ids": pa.array([p.ids for p, _, _ in placed], pa.list_(pa.int32()))})


def pack(docs: DataFrame, vocabulary: tuple[str, str], limits: Limits = Limits(), prompt_chars: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every token in exactly one sequence.

    ``vocabulary`` is the folder and the name of a byte-level vocabulary that every executor can open (see
    ``encoding``). An added token's string in a text becomes that token. Each text's ids end with an
    end-of-text id. ``prompt_chars`` names a column with the number of leading code points that bear no
    loss (instructions); without it all tokens do. Returns one row per piece with its ids, its place in
    the document and in its sequence. Each task packs the rows it reads, so nothing is shuffled and the
    sequences of a task are numbered from its own range.

    A null or empty text has the end id alone; repeated rows are packed each; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prompt = F.coalesce(F.col(prompt_chars), F.lit(0)) if prompt_chars else F.lit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(*vocabulary).encode, allowed_special="all")
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        id_type = None
        for batch in slices(batches):
            placed, id_type = [], batch.column("doc_id").type
            for doc, text, chars in zip(batch.column("doc_id").to_pylist(), strings(batch.column("text")),
                                        batch.column("prompt").to_pylist()):
                ids = np.array([*encode(text), END_OF_TEXT], np.int32)
                skip = len(encode(text[:chars])) if chars else 0
                placed += packer.add(Piece(doc, 0, ids, len(ids), skip))
            yield _rows(placed, id_type)
        if id_type is not None:
            yield _rows(list(packer.fill()), id_type)

    return docs.select("doc_id", "text", prompt.cast("long").alias("prompt")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
             "sequence_id long, offset long, ids array<int>")


def byte_level() -> tuple[str, str]:
    """The folder and name of the default vocabulary."""
    return os.environ["TOKENIZER_DIR"], "byte_bpe_50k"


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), byte_level()).drop("ids", "loss_tokens")
