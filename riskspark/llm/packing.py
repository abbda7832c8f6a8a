"""Packing examples into training sequences under several limits at once.

A sequence holds at most so many tokens, segments and loss-bearing tokens.  Each
partition keeps a pool of pieces and fills one sequence at a time with the piece
whose size vector has the largest dot product with the room left, among those that
fit.  When none fits and the gap is worth it, a piece is cut to fill it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.tokens import encoder, tokenizer_path
from riskspark.llm.words import slices
from riskspark.session import ship_package
from riskspark.sources.tables import read_table

POOL = 3000
SMALLEST_GAP = 8


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Example:
    doc_id: int | None
    ids: bytes
    prompt: int  # ids before this one bear no loss

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4


Piece = tuple[Example, int, int]  # an example, where the piece starts, its length


def loss_tokens(piece: Piece) -> int:
    example, start, length = piece
    return max(0, start + length - max(start, example.prompt))


def head_length(piece: Piece, room: np.ndarray) -> int:
    """The longest head of a piece that the room for tokens and loss tokens takes."""
    example, start, length = piece
    return int(min(length, room[0], max(0, example.prompt - start) + room[2]))


class Pool:
    """Pieces that wait for a sequence, with their size vectors."""

    def __init__(self, limits: Limits) -> None:
        self.limits, self.pieces = limits, []
        self.sizes = np.zeros((0, 3))
        self.scale = 1 / np.array([limits.tokens, limits.segments, limits.loss_tokens], float) ** 2

    def add(self, pieces: list[Piece]) -> None:
        self.pieces += pieces
        sizes = [(p[2], 1, loss_tokens(p)) for p in pieces]
        self.sizes = np.concatenate([self.sizes, np.array(sizes, float).reshape(-1, 3)])

    def take(self, at: int) -> Piece:
        """Remove a piece; the last one moves to its place."""
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at], self.sizes[at] = last, self.sizes[-1]
        self.sizes = self.sizes[:-1]
        return piece

    def fill_sequence(self) -> list[Piece]:
        """One sequence; it is short only if the pool ran empty or no limit leaves room."""
        limits, sequence = self.limits, []
        room = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        while self.pieces and room[0] > 0 and room[1] > 0:
            fit = self.sizes @ (room * self.scale)
            fit[(self.sizes > room).any(axis=1)] = -1
            at = int(fit.argmax())
            if fit[at] < 0 and room[0] < SMALLEST_GAP:
                break
            piece = self.take(at)
            if fit[at] < 0:
                cut = head_length(piece, room)
                if cut == 0:
                    self.add([piece])
                    break
                self.add([(piece[0], piece[1] + cut, piece[2] - cut)])
                piece = (piece[0], piece[1], cut)
            sequence.append(piece)
            room -= (piece[2], 1, loss_tokens(piece))
        return sequence


def split_tail(sequence: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """A partition's last sequence as sequences of powers of two, which need no padding."""
    left = sum(p[2] for p in sequence)
    if left * 20 > limits.tokens * 19:
        yield sequence
        return
    pieces = sequence[::-1]
    while left:
        size, part = 1 << (left.bit_length() - 1), []
        left -= size
        while size:
            example, start, length = pieces.pop()
            cut = min(length, size)
            part.append((example, start, cut))
            if cut < length:
                pieces.append((example, start + cut, length - cut))
            size -= cut
        yield part


def pack(examples: Iterator[list[Example]], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences that hold every id of all examples exactly once."""
    pool = Pool(limits)
    whole = min(limits.tokens, limits.loss_tokens)
    for group in examples:
        waiting = []
        for example in group:
            start = 0
            while example.tokens - start > whole:
                yield [(example, start, whole)]
                start += whole
            waiting.append((example, start, example.tokens - start))
        pool.add(waiting)
        while len(pool.pieces) > POOL:
            yield pool.fill_sequence()
    while pool.pieces:
        sequence = pool.fill_sequence()
        if pool.pieces:
            yield sequence
        else:
            yield from split_tail(sequence, limits)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, loss_tokens``.

    An example is the ids of its text and ``end_id``; ids of ``prompt_col``, if
    given, come first and bear no loss.  NULL counts as an empty text.  Numbers of
    sequences are unique, not dense.  Repeated ids are packed like any others.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def examples() -> Iterator[list[Example]]:
            for batch in batches:
                keys = batch.column(0).to_pylist()
                prompts, texts = ([t or "" for t in batch.column(k).to_pylist()] for k in (1, 2))
                for part in slices([len(p) + len(t) for p, t in zip(prompts, texts)]):
                    heads, bodies = words.encode(prompts[part]), words.encode(texts[part])
                    yield [Example(k, p + t + end, len(p) // 4) for k, p, t in zip(keys[part], heads, bodies)]

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
        number, out = TaskContext.get().partitionId() << 33, []
        for sequence in pack(examples(), limits):
            offset = 0
            for piece in sequence:
                example, start, length = piece
                out.append((example.doc_id, start, length, zlib.crc32(example.ids[4 * start:4 * (start + length)]),
                            example.tokens, number, offset, loss_tokens(piece)))
                offset += length
            number += 1
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                "sequence_id long, offset long, loss_tokens long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens, however short they are."""
    limits = Limits(segments=Limits.tokens)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), limits=limits)
