"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (1 to 3 letters, word ends
included) of a language by rank.  A document gets the same kind of list, and the
language whose profile has the smallest out-of-place distance wins: the sum,
over the document's n-grams, of how far each one's rank is from its rank in the
profile, or the profile's length where the profile lacks it.

Defined results: a text that is null, empty or holds no letter is ``und`` with
score 0.  Equal distances go to the language that sorts first.  Equal counts
rank by code point, so a result never depends on partitioning.  Without any
learned language every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.llm.corpus import documents, hash_share, held_out

UNDETERMINED = "und"
PROFILE_LENGTH = 300
# Documents that a language's profile is learned from, about; a profile of 300
# ranks does not change noticeably with more text.
LEARN_FROM_PER_LANGUAGE = 4000

_LETTERS = regex.compile(r"\p{L}+")
_CODE_BITS = 21  # a Unicode code point fits, and three of them fit in one long
_BLOCK = 1 << 20


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the text, packed into longs and ascending, and their counts."""
    words = _LETTERS.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = [_count_block(codes[at : at + _BLOCK + 2], min(_BLOCK, len(codes) - at)) for at in range(0, len(codes), _BLOCK)]
    if len(parts) == 1:
        return parts[0]
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    counts = np.bincount(where, weights=np.concatenate([n for _, n in parts]))
    return grams, counts.astype(np.int64)


def _count_block(codes: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts the n-grams that start in the first ``starts`` places."""
    one = codes.astype(np.int64)
    two = (one[:-1] << _CODE_BITS) | one[1:]
    three = (two[:-1] << _CODE_BITS) | one[2:]
    single = one[:starts]
    return np.unique(np.concatenate([single[single != 32], two[:starts], three[:starts]]), return_counts=True)


def top_ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The ``length`` most frequent n-grams, most frequent first."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of every profiled n-gram in every language, or -1 where a language's profile lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, list[int]]) -> LanguageProfiles:
        languages = sorted(profiles)
        grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        ranks = np.full((len(grams), len(languages)), -1, dtype=np.int32)
        for column, language in enumerate(languages):
            ranks[np.searchsorted(grams, profiles[language]), column] = np.arange(len(profiles[language]))
        return cls(languages, grams, ranks)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language, and by what share its distance is below the runner-up's (0 to 1)."""
        own = top_ranked(*count_ngrams(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        far = PROFILE_LENGTH
        ranks = self.ranks[at[known]]
        moved = np.where(ranks < 0, far, np.abs(ranks - np.flatnonzero(known)[:, None]))
        distance = moved.sum(axis=0) + far * int((~known).sum())
        best = int(np.argmin(distance))
        runner_up = np.delete(distance, best).min(initial=far * len(own))
        return self.languages[best], float(1 - distance[best] / runner_up) if runner_up else 0.0

    def identify_column(self, text: Column) -> Column:
        """Column of ``struct<lang_pred, score>`` for a text column."""

        def identify(texts: pa.Array) -> pa.Array:
            found = [self.identify(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"],
            )

        return F.arrow_udf(identify, "lang_pred string, score double")(text)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter, by the same rule as for its n-grams."""
    return F.arrow_udf(lambda texts: pa.array([bool(_LETTERS.search(t.as_py() or "")) for t in texts], pa.bool_()), "boolean")(text)


def learn_profiles(labelled: DataFrame, per_language: int = LEARN_FROM_PER_LANGUAGE) -> LanguageProfiles:
    """Learn profiles from ``text`` and ``lang`` of the rows given; rows without a language are passed over.

    About ``per_language`` documents of each language are read, chosen by a hash
    of their ``doc_id``.
    """
    rows = labelled.where("lang is not null").select("doc_id", "lang", "text")
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    # One row for each language, so this side is always small.
    chosen = rows.join(F.broadcast(shares), "lang").where(hash_share(F.col("doc_id"), F.col("share")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        chosen.select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_count))
        .where(F.col("rank") <= PROFILE_LENGTH)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: r["rank"]):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return LanguageProfiles.build(profiles)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found.setdefault(lang, []).append(count_ngrams(text.as_py()))
        for lang, parts in found.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(where, weights=np.concatenate([n for _, n in parts]), minlength=len(grams))
            columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; profiles are learned from the part that isn't held out."""
    docs = documents(spark, folder)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", profiles.identify_column(F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
