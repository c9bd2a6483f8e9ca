"""Tables that are replaced as a whole.

Every version is written to a folder of its own and counts only once a record of it has been
published, after its last row. A write that fails halfway leaves the version before it in use.
One writer at a time; earlier versions stay on disk.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_snapshot(df: DataFrame, path: str, number: int, format: str = "parquet") -> None:
    """Write a complete version and publish it; a repeated number replaces its version."""
    df.write.mode("overwrite").format(format).save(f"{path}/snapshots/{BATCH_COLUMN}={number}")
    df.sparkSession.range(1).write.mode("overwrite").parquet(f"{path}/published/{BATCH_COLUMN}={number}")


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The number of the newest published version, or None; only earlier ones than ``before`` if given."""
    try:
        published = spark.read.schema("id long").parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        published = published.where(F.col(BATCH_COLUMN) < before)
    return published.agg(F.max(BATCH_COLUMN)).first()[0]


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None, format: str = "parquet") -> DataFrame | None:
    """The rows of the newest published version, which may be none; None where nothing is published."""
    number = newest_snapshot(spark, path, before)
    return None if number is None else spark.read.format(format).load(f"{path}/snapshots/{BATCH_COLUMN}={number}")
