"""End-to-end jobs: read, reconcile or transform, and write to one or more sinks.

Jobs that feed two sinks compute their result once and stage it in the shared
checkpoint folder (``ferry.session.stage``); both sinks then read that snapshot,
so the inputs are read once and the two outputs agree. Two sinks still cannot
commit atomically: a failure after the first write leaves that write in place,
so the topic sees at-least-once delivery. CSV folders default to refusing an
existing path, and every failure raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ferry.endpoints import Endpoint
from ferry.functions.jsonenc import record_json, row_json
from ferry.functions.objectid import new_object_id, wrap_object_id
from ferry.operators import reconcile, records
from ferry.operators.common import RECORD_COLUMNS, VEHICLE_FIELDS, id_text, q
from ferry.operators.repeats import COUNT, count_repeats, give_back_repeats
from ferry.session import stage
from ferry.sinks.collection import replace_collection, upsert_by_key, write_collection
from ferry.sinks.files import csv_write
from ferry.sinks.topic import publish
from ferry.sources.collection import read_collection
from ferry.sources.files import csv_scan_dir


def _frame(spark: SparkSession, source, **options) -> DataFrame:
    """A DataFrame as given, or a headed all-text CSV directory read from a path."""
    if isinstance(source, DataFrame):
        return source
    return csv_scan_dir(spark, source, **options)


def _collection(spark: SparkSession, source) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_collection(spark, source)


def reconcile_missing_keys(spark: SparkSession, keys, docs, topic: Endpoint, missing_path: str,
                           key_col: str = "_id", csv_options: dict | None = None,
                           fields: list[str] = VEHICLE_FIELDS) -> DataFrame:
    """Look every listed key up in the collection.

    Found documents are published as JSON messages (no message key); keys without
    a document are written as a headed CSV folder. Returns the routed key rows
    (``route``, ``key_id``, ``value``).
    """
    key_rows = _frame(spark, keys, **(csv_options or {}))
    routed = stage(reconcile.route_keys(key_rows, _collection(spark, docs), key_col, fields), "routed-keys")
    csv_write(routed.where(F.col("route") == "missing").select(F.col("key_id").alias(key_col)), missing_path)
    publish(routed.where(F.col("route") == "matched").select("value"), topic)
    return routed


def resume_reconciliation(keys: DataFrame, docs: DataFrame, sent: DataFrame, topic: Endpoint, missing_path: str,
                          key_col: str = "_id") -> DataFrame:
    """Finish an interrupted ``reconcile_missing_keys``: publish only what its topic still lacks.

    ``sent`` holds the messages found in the topic, parsed. A message counts for a document if all its fields
    are the document's. The missing keys are written anew, in place of the broken run's folder. Returns the
    listed documents with ``listed``, ``published`` and ``to_publish``; a second run publishes nothing.
    """
    listed = count_repeats(keys.select(q(key_col).alias("key_id")))
    found = docs.select(id_text(docs).alias("oid"), *VEHICLE_FIELDS, record_json(*[q(c) for c in RECORD_COLUMNS]).alias("value"))
    looked_up = stage(listed.join(found, reconcile.same_id(docs, F.col("key_id"), "oid"), "left"), "listed-documents")
    missing = looked_up.where("oid is null").select(F.col("key_id").alias(key_col), COUNT)
    csv_write(give_back_repeats(missing), missing_path, mode="overwrite")

    fields = ["oid", *VEHICLE_FIELDS]
    due = looked_up.where("oid is not null").groupBy(*fields, "value").agg(F.sum(COUNT).alias("listed"))
    known = sent.where("status = 'ok'").groupBy(*fields).agg(F.count("*").alias("published"))
    same = due["oid"] == known["oid"]
    for name in VEHICLE_FIELDS:
        same = same & due[name].eqNullSafe(known[name])
    published = F.coalesce("published", F.lit(0))
    state = stage(due.join(known, same, "left").select(
        due["oid"], "listed", published.alias("published"),
        F.greatest(F.col("listed") - published, F.lit(0)).alias("to_publish"), "value"), "publishing-state")
    publish(give_back_repeats(state.where("to_publish > 0").select("value", F.col("to_publish").alias(COUNT))), topic)
    return state.drop("value")


def reconcile_unlisted_records(spark: SparkSession, keys, docs, topic: Endpoint, errors: Endpoint,
                               key_col: str = "_id") -> DataFrame:
    """Compare the collection with the key lists by ObjectId.

    Documents that no key names go, with their own ``_id``, to the error
    collection; documents named by keys are published (once per naming key
    row). Returns ``route``, ``oid``, ``value``.
    """
    routed = stage(reconcile.route_documents(_frame(spark, keys), _collection(spark, docs), key_col, keep_document=True),
                   "routed-docs")
    write_collection(routed.where(F.col("route") == "unlisted").select("document.*"), errors)
    publish(routed.where(F.col("route") == "matched").select("value"), topic)
    return routed.drop("document")


def publish_common_rows(spark: SparkSession, feeds, topic: Endpoint, out_path: str, n: int = 3,
                        cols: list[str] = RECORD_COLUMNS, csv_options: dict | None = None) -> DataFrame:
    """Records seen exactly ``n`` times across the feed files, published as JSON and
    written as a headed CSV folder. Returns the records with ``value``."""
    rows = _frame(spark, feeds, **(csv_options or {}))
    common = stage(records.record_messages(records.rows_with_count(rows, cols, n), cols), "common-rows")
    # published last: a run that may not write its CSV folder adds no message
    csv_write(common.select(*[q(c) for c in cols]), out_path)
    publish(common.select("value"), topic)
    return common


def route_common_rows(spark: SparkSession, feeds, topic: Endpoint, out_path: str, n: int = 3,
                      cols: list[str] = RECORD_COLUMNS, csv_options: dict | None = None) -> DataFrame:
    """Distinct records split by one count: seen exactly ``n`` times to CSV, all others
    published as JSON. Returns the records with ``route`` and ``value`` (others only)."""
    rows = _frame(spark, feeds, **(csv_options or {}))
    routed = records.route_by_count(rows, cols, n)
    routed = stage(routed.withColumn(
        "value", F.when(F.col("route") == "other", record_json(*[q(c) for c in cols]))), "routed-rows")
    csv_write(routed.where(F.col("route") == "common").select(*[q(c) for c in cols]), out_path)
    publish(routed.where(F.col("route") == "other").select("value"), topic)
    return routed


def merge_csv_files(spark: SparkSession, source, out_path: str, files: int = 1,
                    csv_options: dict | None = None) -> None:
    """Compact a directory of CSV files into exactly ``files`` headed part files."""
    csv_write(_frame(spark, source, **(csv_options or {})), out_path, files=files)


def csv_to_topic(spark: SparkSession, source, topic: Endpoint, cols: list[str] = RECORD_COLUMNS,
                 csv_options: dict | None = None) -> DataFrame:
    """Publish every CSV row as one JSON message of ``cols`` (texts as read)."""
    rows = _frame(spark, source, **(csv_options or {}))
    messages = rows.select(record_json(*[q(c) for c in cols]).alias("value"))
    publish(messages, topic)
    return messages


def csv_to_collection(spark: SparkSession, source, collection: Endpoint, cols: list[str] = RECORD_COLUMNS,
                      id_col: str = "_id", mode: str | None = None) -> DataFrame:
    """Load CSV rows as documents keyed by ``_id`` wrapped as an ObjectId struct.

    Rows whose id is already stored replace that document (the connector's
    upsert; a file collection is merged with ``upsert_by_key``). Returns the rows as
    written.
    """
    rows = _frame(spark, source)
    docs = rows.select(*[wrap_object_id(q(c)).alias(c) if c == id_col else q(c) for c in cols])
    if not (collection.is_file and mode == "upsert"):
        write_collection(docs, collection, None if mode == "upsert" else mode)
        return docs
    # One document per id: the greatest row, so reruns pick the same one.
    fields = [c for c in cols if c != id_col]
    latest = (docs.groupBy(F.col(f"{id_col}.oid").alias("__k"))
              .agg(F.max(F.struct(*[q(c) for c in fields])).alias("__r"))
              .select("__k", wrap_object_id("__k").alias(id_col), *[F.col(f"__r.{c}").alias(c) for c in fields]))
    try:
        stored = read_collection(spark, collection).withColumn("__k", F.col(f"{id_col}.oid"))
    except AnalysisException as error:
        # only a missing collection may be created anew; any other error leaves the stored one as it is
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    merged = latest if stored is None else upsert_by_key(stored, latest, "__k")
    replace_collection(merged.drop("__k"), collection)
    return docs


def collection_to_csv(spark: SparkSession, docs, out_path: str, partition_by: list[str] | None = None,
                      writers_per_value: int = 16, max_records_per_file: int = 1_000_000) -> None:
    """Export documents with their id as text, whether it is an ObjectId or a plain value.

    With ``partition_by`` each value gets its own sub-folder, written by at most
    ``writers_per_value`` tasks, with files of at most ``max_records_per_file`` rows.
    """
    d = _collection(spark, docs)
    flat = d.select(id_text(d).alias("_id"), *[q(c) for c in VEHICLE_FIELDS])
    if partition_by:
        flat = flat.select(*[c for c in flat.columns if c not in partition_by], *partition_by)
        csv_write(flat, out_path, partition_by=partition_by, writers_per_value=writers_per_value,
                  maxRecordsPerFile=str(max_records_per_file))
        return
    csv_write(flat, out_path)


def records_to_csv(records_df: DataFrame, out_path: str) -> None:
    """Write typed records as a headed CSV folder."""
    csv_write(records_df, out_path)


def records_to_collection(records_df: DataFrame, collection: Endpoint) -> None:
    """Insert records without ids. The connector generates ids itself; a file
    collection gets a fresh ObjectId-shaped id per row."""
    if collection.is_file:
        records_df = records_df.select(wrap_object_id(new_object_id()).alias("_id"), *records_df.columns)
    write_collection(records_df, collection)


def copy_csv(spark: SparkSession, source, out_path: str, cols: list[str] | None = None) -> None:
    """Copy a table to a CSV folder, replacing whatever the folder held."""
    df = _frame(spark, source)
    csv_write(df.select(*[q(c) for c in cols]) if cols else df, out_path, mode="overwrite")


def encode_rows(df: DataFrame) -> DataFrame:
    """Each whole row as one JSON text in ``value``."""
    return df.select(row_json(df).alias("value"))
