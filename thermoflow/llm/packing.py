"""Packing tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  A piece goes to the open sequence whose free room, as a
vector of the three, has the largest dot product with what the piece needs.
Examples may be cut: whole sequences are cut off long ones first, and where a
rest fits nowhere whole, it is cut to fill an open sequence.  Each Spark
partition packs its own rows with a few open sequences in memory, so no rows are
shuffled, a lost task is simply run again, and at most one sequence in a
partition is left part-filled for want of tokens.

Defined results: a null text is an empty example, which still has its end token.
Rows that share an id are separate examples.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.corpus import documents

VOCABULARY_FILE = "word_bpe_49k.json"
END_TOKEN = 1
ID_BYTES = 4

BLOCK_CHARACTERS = 1 << 20
# Runs whose ids a Python worker keeps, beside those of the block at hand: some 50 MB.
REMEMBERED_RUNS = 250_000
# Rows of a batch whose texts are Python strings at the same time.
ROWS_AT_ONCE = 1000
WORD_END = "</w>"
# Characters that no normalization changes but for their case, and the
# vocabulary's split pattern as it reads for them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
_PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+|\n")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class WordTokenizer:
    """A tokenizer that never merges across spaces, so the ids of each space-free run can be kept and used again.

    Ids come as bytes, 4 for each id, little-endian.

    Runs of plain Latin text, by far the most, are encoded many at a time through
    the same merges as byte ranks, in which the byte 0 (never in plain text)
    marks the end of a word; this takes a tenth of the time.  The result is the
    same as long as the merges can build every token from its own bytes, which
    holds for merges that were learned together and is part of the tests.
    """

    def __init__(self, vocabulary_path: str, remember: int = REMEMBERED_RUNS):
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.remember = remember
        self.known: dict[str, bytes] = {}
        with open(vocabulary_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        to_byte = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # Single bytes first, then those that end a word, then the merges by priority.
        order = [*to_byte, *(letter + WORD_END for letter in to_byte), *map("".join, pairs)]
        ranks = {}
        for rank, token in enumerate(order):
            raw = b"".join(map(to_byte.__getitem__, token.removesuffix(WORD_END)))
            ranks.setdefault(raw + b"\0" if token.endswith(WORD_END) else raw, rank)
        self.ids = np.array([model["vocab"][token] for token in order], "<u4")
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        (self.between,) = self.merges.encode_ordinary("\n\0")

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text; new runs are learned for many texts at once."""
        block, size = [], 0
        for text in texts:
            block.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size > BLOCK_CHARACTERS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[bytes]:
        needed = set().union(*block)
        if len(self.known) > self.remember:
            # Workers outlive their tasks, and so do these.  Frequent runs are in nearly every block and stay.
            self.known = {run: self.known[run] for run in needed if run in self.known}
        self.learn(list(needed.difference(self.known)))
        for runs in block:
            yield b"".join(map(self.known.__getitem__, runs))

    def learn(self, runs: list[str]) -> None:
        """Remember the ids of runs that were not known."""
        plain = [run for run in runs if _PLAIN.fullmatch(run)]
        words = _PLAIN_WORDS.findall("\n".join(plain).lower() + "\n")
        ranks = np.array(self.merges.encode_ordinary("\0".join(words) + "\0"))
        ids = self.ids[ranks].tobytes()
        start = 0
        for run, end in zip(plain, (np.flatnonzero(ranks == self.between) * ID_BYTES).tolist()):
            self.known[run] = ids[start:end]
            start = end + ID_BYTES
        if len(plain) < len(runs):
            others = [run for run in runs if run not in self.known]
            for run, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
                self.known[run] = np.array(encoded.ids, "<u4").tobytes()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file: itself if visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(0x100)]


@lru_cache(maxsize=2)
def load(vocabulary_path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core already
    return WordTokenizer(vocabulary_path)


@dataclass
class Piece:
    """A stretch of an example; its tokens from ``loss_from`` on (counted in the example) bear loss."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int
    loss_from: int = 0

    def loss(self, length: int) -> int:
        return min(length, max(0, self.start + length - self.loss_from))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        head = Piece(self.doc_id, self.start, length, self.ids[:at], self.doc_tokens, self.loss_from)
        rest = Piece(self.doc_id, self.start + length, self.length - length, self.ids[at:], self.doc_tokens, self.loss_from)
        return head, rest


@dataclass
class Sequence:
    """An open sequence and the room left in it."""

    limits: Limits
    tokens: int
    segments: int
    loss_tokens: int
    pieces: list[Piece] = field(default_factory=list)

    @classmethod
    def empty(cls, limits: Limits) -> Sequence:
        return cls(limits, limits.tokens, limits.segments, limits.loss_tokens)

    def room_for(self, piece: Piece) -> int:
        """How many of the piece's first tokens fit."""
        if not self.segments:
            return 0
        without_loss = max(0, piece.loss_from - piece.start)
        return min(piece.length, self.tokens, without_loss + self.loss_tokens)

    def match(self, piece: Piece) -> float:
        """Dot product of the piece's needs and the room left, each as a share of its limit."""
        most = self.limits
        return (
            piece.length * self.tokens / most.tokens**2
            + self.segments / most.segments**2
            + piece.loss(piece.length) * self.loss_tokens / most.loss_tokens**2
        )

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens -= piece.length
        self.segments -= 1
        self.loss_tokens -= piece.loss(piece.length)

    @property
    def full(self) -> bool:
        return not (self.tokens and self.segments and self.loss_tokens)


def pack(examples: Iterable[Piece], limits: Limits, open_at_most: int = 16) -> Iterator[list[Piece]]:
    """Packs whole examples, given as pieces from 0 on, and yields the pieces of each finished sequence."""
    open_sequences: list[Sequence] = []
    for piece in examples:
        while piece.length:
            whole = [s for s in open_sequences if s.room_for(piece) == piece.length]
            if whole:
                target = max(whole, key=lambda s: s.match(piece))
            elif piece.length >= limits.tokens or len(open_sequences) < open_at_most:
                target = Sequence.empty(limits)
                open_sequences.append(target)
            else:
                target = max(open_sequences, key=lambda s: s.room_for(piece))
            head, piece = piece.cut(target.room_for(piece))
            target.add(head)
            if target.full:
                open_sequences.remove(target)
                yield target.pieces
    # The last open sequences are filled up from one another.
    left = sorted((p for s in open_sequences for p in s.pieces), key=lambda p: -p.length)
    target = Sequence.empty(limits)
    for piece in left:
        while piece.length:
            head, piece = piece.cut(target.room_for(piece))
            if head.length:
                target.add(head)
            if piece.length:
                yield target.pieces
                target = Sequence.empty(limits)
    if target.pieces:
        yield target.pieces


def pack_texts(docs: DataFrame, vocabulary_path: str, limits: Limits = Limits(), loss_from: str | None = None) -> DataFrame:
    """Tokenizes ``text`` and packs it; returns ``PIECES``, one row for each piece, its ids included.

    ``loss_from`` names an integer column that says from which token of an example
    on the tokens bear loss, null for the first; without it all do.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = load(vocabulary_path)
        end = END_TOKEN.to_bytes(ID_BYTES, "little")
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        for part in parts:
            doc_ids, texts, first_losses = (part.column(i).to_pylist() for i in range(3))
            for doc_id, ids, first_loss in zip(doc_ids, tokenizer.encode_all([t or "" for t in texts]), first_losses):
                length = len(ids) // ID_BYTES + 1
                yield Piece(doc_id, 0, length, ids + end, length, first_loss)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for number, pieces in enumerate(pack(examples(batches), limits)):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, first_id + number, offset))
                offset += p.length
            if len(rows) >= 2000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    first_loss = F.coalesce(F.col(loss_from).cast("long"), F.lit(0)) if loss_from else F.lit(0)
    return docs.select(F.col("doc_id").cast("long"), "text", first_loss).mapInArrow(pack_partition, PIECES)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences: where each piece lies, and a checksum of its ids."""
    pieces = pack_texts(documents(spark, folder), vocabulary_path(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
