"""Streams over files that keep arriving in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reconcile, words
from ferry.operators.common import RECORD_COLUMNS, q
from ferry.sinks.files import csv_write
from ferry.snapshots import write_snapshot
from ferry.sources.files import csv_stream
from ferry.streaming.batches import write_batch


def common_rows(spark: SparkSession, source_dir: str, schema, out_path: str, checkpoint: str,
                n: int = 3, cols: list[str] = RECORD_COLUMNS, trigger: dict | None = None,
                csv_options: dict | None = None):
    """Keep the records seen exactly ``n`` times current as CSV files arrive.

    Counts per distinct record live in the checkpointed state (one entry per
    distinct record, so state grows with the number of distinct records).
    Because "exactly n" is not monotonic, every trigger publishes a complete new
    snapshot below ``out_path``; ``latest_snapshot`` reads the newest one.
    Returns the started query.
    """
    rows = csv_stream(spark, source_dir, schema, **(csv_options or {}))
    counts = rows.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.where(F.col("__n") == n).drop("__n"), out_path, batch_id)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def reconcile_keys(spark: SparkSession, keys_dir: str, schema, docs: DataFrame, ledger_path: str,
                   topic_path: str, missing_path: str, checkpoint: str, key_col: str = "_id",
                   trigger: dict | None = None, csv_options: dict | None = None):
    """Reconcile key-list files as they arrive against a static collection.

    Each micro-batch of key rows is routed against the collection with the
    batch lookup,
    written once to the ledger, and from there matched values are appended to
    the topic folder and missing keys to the CSV folder, each under the batch id.
    """
    keys = csv_stream(spark, keys_dir, schema, **(csv_options or {}))

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(reconcile.route_keys(batch, docs, key_col), ledger_path, batch_id)
        settled = spark.read.parquet(f"{ledger_path}/batch_id={batch_id}")
        write_batch(settled.where(F.col("route") == "matched").select("value"), topic_path, batch_id)
        csv_write(settled.where(F.col("route") == "missing").select(F.col("key_id").alias(key_col)),
                  f"{missing_path}/batch_id={batch_id}", mode="overwrite")

    return (keys.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def word_counts(spark: SparkSession, text_dir: str, out_path: str, checkpoint: str,
                trigger: dict | None = None):
    """Keep token counts current as text files arrive.

    Running counts live in the checkpointed state; each trigger appends the
    words whose count changed (update mode) under its batch id. The current
    count of a word is its row in the newest batch that holds it.
    """
    lines = spark.readStream.option("lineSep", "\n").text(text_dir)
    counts = words.word_count(lines)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def current_word_counts(updates: DataFrame) -> DataFrame:
    """The newest count of each word across update batches."""
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
