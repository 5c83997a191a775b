"""From raw documents to packed training sequences, in stages that can each be run and inspected alone.

Each stage takes the documents that the one before it kept and returns the documents
it keeps, in the columns of ``documents``; the last returns packed sequences.
``run`` writes every stage as Parquet and reads it back for the next, so a lost
executor costs a part of one stage, and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import language, packing, personal_data, quality, simhash
from thermoflow.llm.corpus import documents
from thermoflow.session import scratch_path
from thermoflow.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without letters, also if no language could be learned."""
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(language.has_letters(F.col("text")))
    return docs.where(profiles.identify_column(F.col("text"))["lang_pred"] != language.UNDETERMINED)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality trees, learned from the labels of these documents, score low."""
    trees = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(trees.score_column(F.col("text")) >= quality.KEEP_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id."""
    return simhash.keep_representatives(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = personal_data.mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences, one row for each piece."""
    return packing.pack_texts(docs, packing.vocabulary_path())


STAGES = [
    ("language", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; stage tables stay under ``spark.checkpoint.dir``."""
    folder = scratch_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
