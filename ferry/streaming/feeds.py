"""Feed files that keep a collection current while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.endpoints import Endpoint
from ferry.functions.jsonenc import record_json
from ferry.functions.numbers import strict_int
from ferry.functions.objectid import lower_hex, wrap_object_id
from ferry.operators.common import RECORD_COLUMNS, VEHICLE_FIELDS, flat_documents, q
from ferry.operators.validation import feed_row_check
from ferry.session import stage
from ferry.sinks.collection import replace_collection
from ferry.snapshots import latest_snapshot
from ferry.sources.files import csv_stream
from ferry.streaming.batches import BATCH_COLUMN, read_batches, start_collection, write_batch


def field_votes(valid: DataFrame) -> DataFrame:
    """How many valid feed rows give each vehicle id each value of each field: ``oid``, ``field``, ``value``, ``n``.

    A row also votes for its ``_id``, so that an id whose fields are all null is known as well.
    """
    values = {c: q(c) for c in VEHICLE_FIELDS} | {"year": strict_int("year", trim_spaces=True).cast("string")}
    votes = F.array(F.struct(F.lit("_id").alias("field"), F.lit("").alias("value")),
                    *[F.struct(F.lit(c).alias("field"), v.alias("value")) for c, v in values.items()])
    return valid.select(lower_hex("_id").alias("oid"), F.explode(votes).alias("vote")).where(
        "vote.value is not null").groupBy("oid", "vote.field", "vote.value").agg(F.count("*").alias("n"))


def agreed_fields(votes: DataFrame) -> DataFrame:
    """Per id the value of each field that most rows gave, the smallest one of equals (year as a number)."""
    rank = F.struct((-F.col("n")).alias("votes"), F.when(F.col("field") == "year", F.col("value").try_cast("int")).alias("number"),
                    "value")
    best = {c: F.min(F.when(F.col("field") == c, rank)) for c in VEHICLE_FIELDS}
    return votes.groupBy("oid").agg(*[b.getField("value").alias(c) for c, b in best.items()]).withColumn(
        "year", F.col("year").cast("int"))


def feeds_into_collection(spark: SparkSession, source_dir: str, schema, docs: DataFrame, collection: Endpoint,
                          votes_path: str, topic_path: str, quarantine_path: str, checkpoint: str,
                          trigger: dict | None = None, csv_options: dict | None = None):
    """Keep the collection current as feed files arrive; returns both started queries.

    Rows with a malformed id or year go to ``quarantine_path`` with their reason. The others vote:
    each field of a vehicle takes the value that most of its rows gave so far, so the order in which
    rows arrive doesn't matter. Where no row gives a value, a document keeps its own. ``collection``
    is a folder of files that this stream alone writes; it starts as ``docs``.

    The number of votes for each value is kept in checkpointed state, one entry for each different
    value. A batch writes the counts it changed, settles the vehicles concerned from all counts so
    far, publishes those that differ from the version before it, and stores the next version. All of
    it lies under the batch's number and follows from earlier batches only, so a repeated batch
    replaces its own output.
    """
    checked = feed_row_check(csv_stream(spark, source_dir, schema, **(csv_options or {})))
    start_collection(docs, collection)

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, votes_path, batch_id)
        counts = read_batches(session, votes_path).where(F.col(BATCH_COLUMN) <= batch_id)
        touched = counts.where(F.col(BATCH_COLUMN) == batch_id).select("oid").distinct()
        # counts only grow, so the highest one of a value is its newest
        votes = counts.join(touched, "oid", "left_semi").groupBy("oid", "field", "value").agg(F.max("n").alias("n"))
        stored = flat_documents(latest_snapshot(session, collection.path, batch_id, collection.format))
        own = stored.select(F.col("oid").alias("__oid"), F.struct(*VEHICLE_FIELDS).alias("own"))
        fields = [F.coalesce(q(c), F.col("own").getField(c)).alias(c) for c in VEHICLE_FIELDS]
        settled = agreed_fields(votes).join(own, F.col("oid") == F.col("__oid"), "left").select("oid", *fields, "own")
        changed = stage(settled.where(~F.struct(*VEHICLE_FIELDS).eqNullSafe(F.col("own"))).select("oid", *VEHICLE_FIELDS),
                        "settled-vehicles")
        documents = changed.select(wrap_object_id("oid").alias("_id"), *VEHICLE_FIELDS)
        write_batch(documents.select(F.col("_id.oid").alias("key"), record_json(*RECORD_COLUMNS).alias("value")), topic_path, batch_id)
        kept = stored.join(changed.select("oid"), "oid", "left_anti")
        replace_collection(kept.select(wrap_object_id("oid").alias("_id"), *VEHICLE_FIELDS).union(documents), collection, batch_id)

    trigger = trigger or {"availableNow": True}
    settle_q = (field_votes(checked.where("valid")).writeStream.outputMode("update").foreachBatch(settle)
                .option("checkpointLocation", f"{checkpoint}/votes").trigger(**trigger).start())
    quarantine_q = (checked.where("not valid").drop("valid").writeStream.format("parquet").option("path", quarantine_path)
                    .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return settle_q, quarantine_q
