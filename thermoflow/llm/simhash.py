"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints link
when they differ in at most two bits, and linked ones form groups.

Search: a fingerprint is cut into three segments.  With two bit errors in all,
one segment is free of errors and the next one (cyclically) has at most one.  The
next segment, padded to 23 bits, is decoded by the binary Golay code: its keys are
the indices of all codewords within 4 bits.  Any vector lies within 3 bits of a
codeword, so two segments that differ in one bit always share a key.  Exact
segment plus codeword index make a key of 33 bits; a fingerprint has 16 of them on
average.

Verification: fingerprints that share a key with another one are spread to all
values within one bit of them.  Two fingerprints are within two bits exactly if
these sets meet, and at most 65 fingerprints can meet in one value.  So the work
grows with the number of fingerprints, never with its square, however large a
group is, and no link is lost.

Defined results: a null text is an empty one; texts without words have fingerprint
0 and link like any other.  A group is named after its smallest doc_id.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermoflow.llm.components import connected_components
from thermoflow.llm.corpus import documents

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 1 << 14

# Generator polynomial of the binary Golay code of length 23:
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n).view(np.uint8).reshape(n, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        votes += np.unpackbits(hashes[at : at + _BLOCK], axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column, as longs with the same 64 bits."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def golay_keys(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit vectors: all pairs of a vector's position and the index of a codeword within 4 bits of it."""
    nearest, leaders, light = _golay_tables()
    error = leaders[_syndrome(segments)]
    rows, keys = [np.arange(len(segments))], [(segments ^ error) >> 11]
    # Only a vector 3 bits away from its codeword has others 4 bits away: those
    # that differ from it by a codeword of weight 7 that covers the 3 bits.
    far = np.flatnonzero(nearest[_syndrome(segments)] == 3)
    for at in range(0, len(far), _BLOCK):
        some = far[at : at + _BLOCK]
        row, word = np.nonzero((error[some][:, None] & ~light[None, :]) == 0)
        rows.append(some[row])
        keys.append((segments[some[row]] ^ error[some[row]] ^ light[word]) >> 11)
    return np.concatenate(rows), np.concatenate(keys)


def _syndrome(vectors: np.ndarray) -> np.ndarray:
    """Remainder by the generator polynomial."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight of the error and the error itself for each syndrome; the codewords of weight 7."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    leaders = np.zeros(1 << 11, np.int64)
    leaders[_syndrome(errors)] = errors
    all_vectors = np.arange(1 << 12) << 11
    codewords = all_vectors | _syndrome(all_vectors)
    return np.bitwise_count(leaders), leaders, codewords[np.bitwise_count(codewords) == 7]


def _search_keys(batches):
    for batch in batches:
        prints = batch.column(0).to_numpy()
        bits = prints.view(np.uint64)
        parts = [((bits >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64) for first, length in SEGMENTS]
        for i, exact in enumerate(parts):
            rows, words = golay_keys(parts[(i + 1) % 3])
            keys = (i << 40) | (exact[rows] << 12) | words
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "print"])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b``: links that join all fingerprints within two bits of each other, directly or through others.

    ``prints`` has one long column, ``print``, without repeats.
    """
    keyed = prints.select("print").mapInArrow(_search_keys, "key long, print long")
    shared = keyed.groupBy("key").count().where("count > 1").select("key").checkpoint()
    near = keyed.join(shared, "key", "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    around = near.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    # At most 65 fingerprints lie within one bit of a value.
    meeting = around.groupBy("value").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    links = meeting.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
    return links.where("a <> b").distinct()


def group_near_duplicates(rows: DataFrame) -> DataFrame:
    """``print, component_id`` for each distinct fingerprint; ``rows`` has ``doc_id`` and ``print``.

    The component is the smallest doc_id of all rows whose fingerprints hang
    together.  Rows with the same fingerprint need no search.
    """
    least = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(least))
    named = least.join(groups, least["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("group")).checkpoint()
    # A table of its own, so that Spark can split the join at very large groups.
    names = named.groupBy("group").agg(F.min("first").alias("component_id")).checkpoint()
    return named.join(names, "group").select("print", "component_id")


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: of its rows the one with the smallest doc_id (nulls last).

    Rows that agree in doc_id and text are the same document and give one row.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", key.alias("key"), fingerprint_column(F.col("text")).alias("print")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    least = rows.groupBy("print").agg(F.min(order).alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(least))
    named = least.join(groups, least["print"] == groups["node"], "left").select("first", F.coalesce("component", "print").alias("group"))
    chosen = named.groupBy("group").agg(F.min("first").alias("first")).select("first.key").checkpoint()
    # The row travels as one value, so its columns can have any names.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("id"), key.alias("key"))
    return whole.join(chosen, "key", "left_semi").dropDuplicates(["key", "id"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    rows = documents(spark, folder).select("doc_id", fingerprint_column(F.col("text")).alias("print")).checkpoint()
    groups = group_near_duplicates(rows).checkpoint()
    found = rows.join(groups, "print")
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
