"""Reports and jobs over the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.endpoints import Endpoint, collection_files, topic_files
from ferry.functions.objectid import wrap_object_id
from ferry.operators import collection as coll
from ferry.operators import history, messages
from ferry.operators.common import VEHICLE_FIELDS
from ferry.plans.tables import consumer_log, docs, flat_docs, topic_messages, transfer_messages
from ferry.session import scratch_path, stage
from ferry.sinks.collection import write_collection
from ferry.sinks.files import csv_write
from ferry.sinks.topic import publish
from ferry.sources.collection import read_collection
from ferry.sources.files import LOSSLESS_CSV_READ, csv_scan

PARSED_COLUMNS = ["topic", "partition", "offset", "key_text", "status", "oid"] + VEHICLE_FIELDS
TOPIC_CSV_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("oid", T.StringType()),
    T.StructField("licensePlate", T.StringType()), T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("year", T.IntegerType()),
])


def quarantine_raw(parsed: DataFrame, path: str) -> None:
    """Unreadable messages ('bad_utf8', 'bad_json'), raw, with their status."""
    bad = parsed.where(F.col("status").isin("bad_utf8", "bad_json"))
    bad.select("topic", "partition", "offset", "key", "value", "timestamp", "status").write.parquet(path)


def parse_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded and parsed with the record schema; unreadable ones are
    written, raw, to a quarantine folder."""
    out = scratch_path(spark, "parse-topic")
    parsed = stage(messages.parse_messages(topic_messages(spark, folder)).drop("__doc"), "parsed-topic")
    quarantine_raw(parsed, f"{out}/quarantine")
    return parsed.select(*PARSED_COLUMNS)


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: which payload shapes producers send."""
    return messages.payload_shapes(messages.parse_messages(topic_messages(spark, folder)))


def latest_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted topic: newest message per (topic, key), deleted keys dropped."""
    return messages.latest_per_key(topic_messages(spark, folder))


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The first copy of each message delivered more than once, with the copy count."""
    return messages.first_copies(topic_messages(spark, folder))


def messages_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range and gaps, nulls and time range."""
    return messages.partition_report(topic_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than a message that arrived before them in their partition."""
    return messages.late_messages(topic_messages(spark, folder))


def hot_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most messages and their share of all traffic."""
    return messages.hot_keys(topic_messages(spark, folder), 10)


def message_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct keys per topic per UTC hour."""
    return messages.counts_by_hour(topic_messages(spark, folder))


def approx_distinct_keys_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: messages and an estimate of distinct keys."""
    return messages.approx_keys_per_topic(topic_messages(spark, folder))


def topic_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Readable records of the topic exported to a headed CSV folder, read back."""
    out = scratch_path(spark, "topic-to-csv")
    parsed = messages.parse_messages(topic_messages(spark, folder))
    ok = parsed.where(F.col("status") == "ok").select(*[f.name for f in TOPIC_CSV_SCHEMA.fields])
    csv_write(ok, out)
    return csv_scan(spark, out, schema=TOPIC_CSV_SCHEMA, **LOSSLESS_CSV_READ)


def upsert_topic_into_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after the topic's updates and deletions, last write per id winning.

    Messages that cannot change the collection go to a quarantine folder; the
    merged collection is written keyed by id. Everything is derived from the
    input only, so a rerun writes the same collection.
    """
    out = scratch_path(spark, "upsert-topic")
    parsed = messages.upsert_candidates(messages.parse_messages(topic_messages(spark, folder)).drop("__doc"))
    parsed = stage(parsed, "upsert-parsed")
    parsed.where(~F.col("candidate")).drop("candidate").write.parquet(f"{out}/quarantine")
    changes = messages.winning_changes(parsed.where("candidate"))
    merged = messages.apply_changes(flat_docs(spark, folder), changes)
    stored = merged.select(wrap_object_id("oid").alias("_id"), *VEHICLE_FIELDS)
    write_collection(stored, collection_files(f"{out}/collection"))
    back = read_collection(spark, collection_files(f"{out}/collection"))
    return back.select(F.col("_id.oid").alias("oid"), *VEHICLE_FIELDS)


def topic_collection_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published record per id compared field by field with the stored document."""
    parsed = messages.parse_messages(topic_messages(spark, folder)).drop("__doc")
    latest = messages.latest_ok_per_key(parsed)
    return coll.field_drift(latest, flat_docs(spark, folder))


def resync_topic(topic_rows: DataFrame, docs: DataFrame, topic: Endpoint) -> DataFrame:
    """Publish, with their keys, the messages that ``topic_rows`` lack to yield the collection; returns them.

    Once they are in the topic, another run finds nothing to publish.
    """
    parsed = messages.upsert_candidates(messages.parse_messages(topic_rows).drop("__doc"))
    missing = stage(messages.resync_messages(messages.winning_changes(parsed.where("candidate")), docs), "resync-messages")
    publish(missing.select(F.col("key_text").alias("key"), "value"), topic)
    return missing


def resync_topic_with_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and deletions that were published to bring the topic in line with the collection."""
    out = scratch_path(spark, "resync-topic")
    return resync_topic(topic_messages(spark, folder), docs(spark, folder), topic_files(f"{out}/topic"))


def plate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each licence plate through both topics: the vehicles that carried it, and when their fields changed."""
    columns = ["topic", F.col("partition").cast("long"), "offset", "timestamp", "status", "oid", *VEHICLE_FIELDS]
    parsed = [messages.parse_messages(table(spark, folder)).select(*columns) for table in (topic_messages, transfer_messages)]
    return messages.plate_changes(stage(parsed[0].union(parsed[1]).where("status = 'ok' and licensePlate is not null"),
                                        "plate-messages"))


def offset_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every range of offsets that the consumer skipped, so that it can fetch exactly those again."""
    return messages.offset_gaps(consumer_log(spark, folder))


def producer_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and declared schema version: messages that fit it and messages that break it."""
    return messages.schema_breaks(consumer_log(spark, folder), messages.parse_messages(topic_messages(spark, folder)))


def record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed messages that may change the collection."""
    parsed = messages.parse_messages(topic_messages(spark, folder)).drop("__doc")
    return messages.upsert_candidates(parsed).where("candidate")


def collection_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each vehicle record with its span of time, to show the collection as of any day."""
    return history.record_versions(record_changes(spark, folder), flat_docs(spark, folder))


def consumer_copy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicles that a consumer's copy now holds wrongly, and whether it skipped or misordered messages."""
    return history.stale_copies(record_changes(spark, folder), consumer_log(spark, folder))


# Reference SQL (DuckDB, over the tables registered as views; timestamps in UTC).
NEWEST_PER_KEY_SQL = """
SELECT topic, decode(key) AS key_text, "partition", "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM topic_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

FIRST_COPIES_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY topic, key, value) AS copies
  FROM topic_messages WINDOW w AS (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset"))
WHERE rn = 1
"""

PARTITION_REPORT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM topic_messages GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prev_max) - epoch_us("timestamp") AS lateness_us FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM topic_messages)
WHERE "timestamp" < prev_max
"""

TOP_TEN_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key_text) AS INTEGER) AS rank, key_text, messages,
       messages / (SELECT count(*) FROM topic_messages) AS share
FROM (SELECT decode(key) AS key_text, count(*) AS messages FROM topic_messages WHERE key IS NOT NULL GROUP BY key)
ORDER BY rank LIMIT 10
"""

HOURLY_COUNTS_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS messages, count(DISTINCT key) AS keys
FROM topic_messages GROUP BY ALL
"""

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT topic, key, value FROM topic_messages"

UNREAD_OFFSETS_SQL = """
SELECT topic, "partition", "before" + 1 AS first_offset, "offset" - 1 AS last_offset FROM (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS "before"
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM consumer_log))
WHERE "offset" > "before" + 1
"""
