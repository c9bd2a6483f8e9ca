"""Streams over a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.endpoints import Endpoint
from ferry.functions.objectid import wrap_object_id
from ferry.operators import messages
from ferry.operators.common import VEHICLE_FIELDS, flat_documents
from ferry.sinks.collection import replace_collection
from ferry.snapshots import latest_snapshot
from ferry.sources.topic import read_topic_stream
from ferry.streaming.batches import start_collection, write_batch

PARSED = ["topic", "partition", "offset", "key_text", "status", "oid"] + VEHICLE_FIELDS


def _trigger(trigger):
    return trigger or {"availableNow": True}


def validate_messages(spark: SparkSession, topic: Endpoint, parsed_path: str, quarantine_path: str,
                      checkpoint: str, trigger: dict | None = None, max_files_per_trigger=None):
    """Parse messages as they arrive: 'ok' and 'deleted' rows to the parsed output,
    unreadable messages (raw, with their status) to quarantine."""
    stream = messages.parse_messages(read_topic_stream(spark, topic, max_files_per_trigger)).drop("__doc")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            readable = F.col("status").isin("ok", "deleted")
            write_batch(batch.where(readable).select(*PARSED), parsed_path, batch_id)
            write_batch(batch.where(~readable).select(*PARSED, "key", "value", "timestamp"),
                        quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def dedupe_messages(spark: SparkSession, topic: Endpoint, out_path: str, checkpoint: str,
                    trigger: dict | None = None, max_files_per_trigger=None):
    """Pass each distinct (topic, key, value) on once, however far apart its copies arrive.

    Seen messages are kept in checkpointed state without a watermark, so the
    state grows with the number of distinct messages. The file sink commits
    each batch exactly once.
    """
    stream = read_topic_stream(spark, topic, max_files_per_trigger)
    firsts = stream.dropDuplicates(["topic", "key", "value"])
    return (firsts.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def _newest_struct(cols):
    return F.struct(F.col("timestamp").alias("__ts"), F.col("partition").alias("__p"),
                    F.col("offset").alias("__o"), *[F.col(c) for c in cols])


def latest_per_key(spark: SparkSession, topic: Endpoint, out_path: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger=None):
    """Maintain the newest message per (topic, key).

    A streaming ``max`` over (timestamp, partition, offset) keeps one state row per
    key and is combined map-side within each batch; every trigger appends the
    keys whose newest message changed. A late message with an older timestamp
    never replaces a newer one.
    """
    stream = read_topic_stream(spark, topic, max_files_per_trigger).where(F.col("key").isNotNull())
    newest = stream.groupBy("topic", "key").agg(F.max(_newest_struct(["value"])).alias("m"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return (newest.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def compacted_view(changes: DataFrame) -> DataFrame:
    """The compacted topic from the emitted changes: newest per key, deletions dropped."""
    final = changes.groupBy("topic", "key").agg(F.max("m").alias("m"))
    return (final.where(F.col("m.value").isNotNull())
            .select("topic", F.col("key").cast("string").alias("key_text"),
                    F.col("m.__p").alias("partition"), F.col("m.__o").alias("offset"),
                    F.col("m.__ts").alias("timestamp"), F.col("m.value").alias("value")))


def topic_to_collection(spark: SparkSession, topic: Endpoint, docs: DataFrame, collection: Endpoint,
                        quarantine_path: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger=None):
    """Apply the topic's updates and deletions to the collection as they arrive.

    ``collection`` is a folder of files that this stream alone writes; it starts as ``docs``, whose
    ids are ObjectIds. Two queries share the parsed stream. One keeps the winning change per id in
    checkpointed state (newest timestamp, then partition, then offset); each batch applies the
    winners it changed to the version before it and stores the result as the next. A repeated batch
    replaces its own version. The other query appends unreadable messages to quarantine through
    the exactly-once file sink. Returns both started queries.
    """
    parsed = messages.upsert_candidates(
        messages.parse_messages(read_topic_stream(spark, topic, max_files_per_trigger)).drop("__doc"))
    cands = parsed.where("candidate").withColumn("deleted", F.col("status") == "deleted")
    winners = cands.groupBy("key_text").agg(F.max(_newest_struct(["deleted"] + VEHICLE_FIELDS)).alias("m"))
    start_collection(docs, collection)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # the changes are read twice, and must not be taken from the state twice
        changes = batch.select(F.col("key_text").alias("oid"), "m.deleted", *[f"m.{c}" for c in VEHICLE_FIELDS]).persist()
        try:
            stored = latest_snapshot(batch.sparkSession, collection.path, batch_id, collection.format)
            merged = messages.apply_changes(flat_documents(stored), changes)
            replace_collection(merged.select(wrap_object_id("oid").alias("_id"), *VEHICLE_FIELDS), collection, batch_id)
        finally:
            changes.unpersist()

    upsert_q = (winners.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", f"{checkpoint}/changes").trigger(**_trigger(trigger)).start())
    quarantine_q = (parsed.where(F.col("status").isin("bad_utf8", "bad_json")).drop("candidate")
                    .writeStream.format("parquet").option("path", quarantine_path)
                    .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**_trigger(trigger)).start())
    return upsert_q, quarantine_q
