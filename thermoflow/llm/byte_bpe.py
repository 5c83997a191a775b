"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, each part is encoded alone, and
neighbours are joined on the way up.  A part's ids can be wrong only near a cut,
so joining re-encodes a window of text around the cut and keeps the ids outside
it.  The window grows until both of its ends lie on a certain boundary: a place
where the split pattern ends a match whatever text stands before or after.  From
there on neither side can change, which makes the joined ids those of the whole
text.  An end of the text is such a boundary as well.

Joining is associative, so the parts of one text could be encoded anywhere; here
the text's own task does it, with memory in proportion to that text.

Defined results: a null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.corpus import documents

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The published split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF = 1 << 15
WINDOW = 64

# No match of the pattern goes on from a visible character to white space, nor
# from a letter to a visible character that isn't one.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[a-zA-Z])(?=[0-9.,;:!?()])")

# The pattern's look ahead exhausts the matcher's stack on longer runs than any
# text should have, so these are cut out as the pattern would.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


class ByteBpe:
    """A byte-level BPE vocabulary given by a rank file."""

    def __init__(self, ranks_path: str, leaf: int = LEAF, window: int = WINDOW):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf, self.window = leaf, window
        self.token_bytes = dict(map(reversed, ranks.items()))
        self.vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self._encode_part(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _encode_part(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run belongs to the word that follows, if one does.
            end = run.end() - (run.end() < len(text))
            ids += self.vocabulary.encode_ordinary(text[at : run.start()])
            ids += self.vocabulary._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self.vocabulary.encode_ordinary(text[at:])

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of text[start:end], from those of its parts before and after ``cut``."""
        low, high = self._boundary_before(text, start, cut), self._boundary_after(text, cut, end)
        kept = self._tokens_over(reversed(left), len(text[low:cut].encode()))
        passed = self._tokens_over(right, len(text[cut:high].encode()))
        return left[: len(left) - kept] + self._encode_part(text[low:high]) + right[passed:]

    def _boundary_before(self, text: str, start: int, cut: int) -> int:
        reach = self.window
        while cut - reach > start:
            # One character more on the left, for the boundary's look behind.
            found = _BOUNDARY.search(text, cut - reach, cut)
            if found and found.start() < cut:
                return found.start()
            reach *= 2
        return start

    def _boundary_after(self, text: str, cut: int, end: int) -> int:
        reach = self.window
        while cut + reach < end:
            found = _BOUNDARY.search(text, cut + 1, cut + reach)
            # At the window's very end the character that follows isn't in view.
            if found and found.start() < cut + reach:
                return found.start()
            reach *= 2
        return end

    def _tokens_over(self, tokens, n_bytes: int) -> int:
        """How many of the tokens, taken in order, make up so many bytes."""
        count = 0
        for token in tokens:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.token_bytes[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, concatenated."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def load(ranks_path: str) -> ByteBpe:
    """One vocabulary for each file and Python worker."""
    return ByteBpe(ranks_path)


def encode_column(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as ``array<int>``."""

    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(ranks_path)
        return pa.array([bpe.encode(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for; null ids give null."""

    def decode(rows: pa.Array) -> pa.Array:
        bpe = load(ranks_path)
        return pa.array([None if r is None else bpe.decode(r) for r in rows.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def round_trip_digests(text: Column, ranks_path: str) -> Column:
    """Encodes and decodes a text column; digests of both, without moving the ids out of the worker.

    Gives ``struct<n_tokens, ids_sha256, decoded_sha256>``; the ids enter their
    digest as decimal numbers with commas between them.
    """

    def digest(texts: pa.Array) -> pa.Array:
        bpe = load(ranks_path)
        found = []
        for text in texts:
            ids = bpe.encode(text.as_py() or "")
            found.append(
                {
                    "n_tokens": len(ids),
                    "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                    "decoded_sha256": hashlib.sha256(bpe.decode(ids)).hexdigest(),
                }
            )
        return pa.array(found, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = documents(spark, folder).select("doc_id", round_trip_digests(F.col("text"), ranks_path).alias("tokens"))
    return tokens.select("doc_id", "tokens.*")
