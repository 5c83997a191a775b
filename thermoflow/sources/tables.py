"""Reading the landed Parquet tables by name.

Every table is read with its declared schema, never inferred, so a job sees the
same column types whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding table ``name``'s columns."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one task per core.

    A small landed table can be a single Parquet row group, which Spark reads
    as one task; decoding or parsing it would then use one core.  Such inputs
    are spread round-robin over the session's default parallelism.  Large
    inputs already have more splits than cores and pass through unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the planner's splits.
        return df
    return df if splits >= cores else df.repartition(cores)
