"""Reading the corpus tables and splitting documents into a learning and a held-out part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.sources.tables import read_table

HELD_OUT_FOLDS = 5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from.  A null id is never held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def hash_share(key: Column, share: Column) -> Column:
    """True for about ``share`` (0 to 1) of the keys, always the same ones."""
    return F.pmod(F.xxhash64(F.lit("share"), key), F.lit(1 << 30)) < share * (1 << 30)
