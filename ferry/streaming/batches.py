"""Idempotent per-batch folders and the views read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.endpoints import Endpoint
from ferry.sinks.collection import replace_collection
from ferry.snapshots import BATCH_COLUMN, newest_snapshot


def write_batch(df: DataFrame, path: str, batch_id: int, format: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").format(format).save(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders under ``path`` with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def start_collection(docs: DataFrame, collection: Endpoint) -> None:
    """Store ``docs`` as a stream's starting state, before its first batch, unless that was done before."""
    if newest_snapshot(docs.sparkSession, collection.path) is None:
        replace_collection(docs, collection, -1)


def run_until_idle(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
