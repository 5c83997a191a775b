"""Token counts of whole texts, without moving any token out of the workers.

Texts are cut into runs at safe boundaries: places where the vocabulary's split
pattern ends a match whatever stands before or after, so the counts of the runs add
up to the count of the text.  Runs repeat a lot, so each batch encodes only those
it has not met yet, in portions of about the same number of bytes; portions bound
the memory of a worker however long its texts are.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library with the
usual split pattern.  Special tokens named in a text count as the library counts
them by default: as one token.

Defined results: a null text counts like an empty one, as no tokens.  A text
without any boundary is one run.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.corpus import documents

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PORTION_BYTES = 1 << 20
REMEMBERED_RUNS = 500_000

# A visible character never shares a match with the blank or line end after it, and
# no special token holds white space.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
# In texts without spaces: a letter, then a digit or punctuation that special tokens lack.
_INNER_BOUNDARY = re.compile(r"(?<=[a-zA-Z一-鿿])(?=[0-9.,;:!?()、。，])")
LONG_RUN = 1 << 10


def split_runs(text: str) -> list[str]:
    """The text in parts that can be encoded alone."""
    runs = _BOUNDARY.split(text)
    if len(text) > LONG_RUN and max(map(len, runs)) > LONG_RUN:
        return [part for run in runs for part in (_INNER_BOUNDARY.split(run) if len(run) > LONG_RUN else [run])]
    return runs


def portions(runs: list[str], size: int) -> list[list[str]]:
    """The runs in lists of about ``size`` bytes; a longer run has a list of its own."""
    found, room = [], 0
    for run in runs:
        need = len(run.encode())
        if not found or need > room:
            found.append([])
            room = size
        found[-1].append(run)
        room -= need
    return found


class TokenCounter:
    """Counts tokens by a vocabulary file, remembering the counts of short runs."""

    def __init__(self, vocabulary_path: str, portion_bytes: int = PORTION_BYTES, remember: int = REMEMBERED_RUNS):
        # Spark runs one task for each core, so the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.portion_bytes, self.remember = portion_bytes, remember
        self.known: dict[str, int] = {}

    def count_all(self, texts: list[str]) -> list[int]:
        counts, block, size = [], [], 0
        for text in texts:
            block.append(split_runs(text))
            size += len(text)
            if size > self.portion_bytes:
                counts += self._count_block(block)
                block, size = [], 0
        return counts + self._count_block(block)

    def _count_block(self, block: list[list[str]]) -> list[int]:
        if len(self.known) > self.remember:
            self.known.clear()
        new = list(set().union(*block).difference(self.known))
        for portion in portions(new, self.portion_bytes):
            encoded = self.tokenizer.encode_batch_fast(portion, add_special_tokens=False)
            self.known.update(zip(portion, map(len, encoded)))
        counts = [sum(map(self.known.__getitem__, runs)) for runs in block]
        for run in new:
            if len(run) > LONG_RUN:
                del self.known[run]
        return counts


@lru_cache(maxsize=2)
def load(vocabulary_path: str) -> TokenCounter:
    """One counter for each file and Python worker."""
    return TokenCounter(vocabulary_path)


def count_column(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column, as ``long``."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(load(vocabulary_path).count_all(pc.fill_null(texts, "").to_pylist()), pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    vocabulary_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counted = documents(spark, folder).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_column(F.col("text"), vocabulary_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
