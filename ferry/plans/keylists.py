"""Reports and jobs over the key lists and the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.endpoints import collection_files, topic_files
from ferry.operators import reconcile, validation
from ferry.operators.messages import parse_messages
from ferry.plans import jobs
from ferry.plans.sqltext import doc_json_sql
from ferry.plans.tables import docs, key_rows, topic_messages
from ferry.session import scratch_path, stage
from ferry.sinks.files import csv_write
from ferry.sources.files import LOSSLESS_CSV_READ, csv_scan


def keys_left_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed key with its document's fields, or nulls when no document has it."""
    joined = reconcile.keys_left_outer(key_rows(spark, folder), docs(spark, folder))
    return joined.select(F.col("_id").alias("key_id"), "list_file", "oid",
                         "licensePlate", "make", "model", "year")


def keys_matched_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each document named by at least one key, once."""
    return reconcile.documents_named(key_rows(spark, folder), docs(spark, folder))


def reconcile_both_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found, keys missing and documents no list names, in one report."""
    return reconcile.both_directions(key_rows(spark, folder), docs(spark, folder))


def reconcile_normalized_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys reconciled after trimming and lower-casing, so padded or upper-case ids match."""
    return reconcile.normalized_routes(key_rows(spark, folder), docs(spark, folder), extra_cols=["list_file"])


def key_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per key-list file: size, nulls, repeats, malformed keys and matches."""
    return reconcile.key_list_profile(key_rows(spark, folder), docs(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys listed more than once, with how often and in how many lists."""
    return reconcile.repeated_keys(key_rows(spark, folder))


def unlisted_records_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """Per make: documents some key names and documents no key names."""
    return reconcile.listed_per_make(docs(spark, folder), key_rows(spark, folder))


def keys_routed_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found and missing per key-list file, and the files that list each of the ten hottest keys."""
    return reconcile.routes_per_list(key_rows(spark, folder), docs(spark, folder))


def suggest_ids_for_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The document that each missing key was probably meant to name: padded, upper-case or cut-short ids."""
    return reconcile.suggested_ids(key_rows(spark, folder), docs(spark, folder))


def validate_object_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Check every key for ObjectId form; valid keys become the clean list, the others
    go to quarantine with their reason."""
    out = scratch_path(spark, "validate-object-ids")
    checked = validation.object_id_check(key_rows(spark, folder))
    checked = stage(checked.select("list_file", F.col("_id").alias("key_id"), "valid", "reason"), "checked-keys")
    csv_write(checked.where("valid").select(F.col("key_id").alias("_id"), "list_file"), f"{out}/clean")
    csv_write(checked.where(~F.col("valid")), f"{out}/quarantine")
    return checked


def reconcile_unlisted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents named by keys are published; documents no key names go to an error collection."""
    out = scratch_path(spark, "reconcile-unlisted")
    return jobs.reconcile_unlisted_records(
        spark, key_rows(spark, folder), docs(spark, folder),
        topic=topic_files(f"{out}/topic"), errors=collection_files(f"{out}/errors"))


def copy_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The key column copied to a CSV folder in overwrite mode, read back."""
    out = scratch_path(spark, "copy-csv")
    jobs.copy_csv(spark, key_rows(spark, folder), out, cols=["_id"])
    return csv_scan(spark, out, schema="_id string", **LOSSLESS_CSV_READ)


def resume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What an interrupted run still has to publish of the listed documents, published by this one."""
    out = scratch_path(spark, "resume-reconciliation")
    sent = parse_messages(topic_messages(spark, folder).where("topic = 'vehicle.matches'")).drop("__doc")
    return jobs.resume_reconciliation(key_rows(spark, folder), docs(spark, folder), sent,
                                      topic_files(f"{out}/topic"), f"{out}/missing")


# Reference SQL (DuckDB, over the tables registered as views).
KEYS_WITH_DOCUMENT_FIELDS_SQL = """
SELECT k._id AS key_id, k.list_file, d._id.oid AS oid, d.licensePlate, d.make, d.model, d.year
FROM lookup_keys k LEFT JOIN car_docs d ON k._id = d._id.oid
"""

DOCUMENTS_NAMED_ONCE_SQL = """
SELECT _id.oid AS oid, licensePlate, make, model, year FROM car_docs
WHERE _id.oid IN (SELECT _id FROM lookup_keys WHERE _id IS NOT NULL)
"""

KEY_AND_DOCUMENT_STATUS_SQL = """
WITH k AS (SELECT _id AS id, count(*) AS n FROM lookup_keys WHERE _id IS NOT NULL GROUP BY _id),
     d AS (SELECT _id.oid AS id FROM car_docs)
SELECT coalesce(k.id, d.id) AS id,
       CASE WHEN k.id IS NULL THEN 'unlisted' WHEN d.id IS NULL THEN 'missing' ELSE 'matched' END AS status,
       coalesce(k.n, 0) AS times_listed
FROM k FULL OUTER JOIN d ON k.id = d.id
"""

KEY_FORM_CHECK_SQL = """
SELECT list_file, _id AS key_id, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN _id IS NULL THEN 'null' WHEN length(_id) <> 24 THEN 'length'
                 WHEN NOT regexp_full_match(_id, '[0-9a-fA-F]{24}') THEN 'not_hex' END AS reason
  FROM lookup_keys)
"""

TIDIED_KEY_ROUTES_SQL = r"""
WITH t AS (SELECT list_file, _id AS key_id,
                  translate(regexp_replace(_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'ABCDEF', 'abcdef') AS norm_id
           FROM lookup_keys),
     d AS (SELECT _id.oid AS oid FROM car_docs)
SELECT t.list_file, t.key_id, t.norm_id,
       CASE WHEN t.norm_id IS NULL OR NOT regexp_full_match(t.norm_id, '[0-9a-f]{24}') THEN 'invalid'
            WHEN d.oid IS NOT NULL THEN 'matched' ELSE 'missing' END AS route,
       d.oid
FROM t LEFT JOIN d ON t.norm_id = d.oid
"""

KEY_FILE_PROFILE_SQL = """
SELECT list_file, count(*) AS rows,
       count(*) FILTER (WHERE _id IS NULL) AS null_keys,
       count(DISTINCT _id) AS distinct_keys,
       count(*) - count(*) FILTER (WHERE _id IS NULL) - count(DISTINCT _id) AS repeated_rows,
       count(*) FILTER (WHERE _id IS NOT NULL AND NOT regexp_full_match(_id, '[0-9a-fA-F]{24}')) AS malformed,
       count(*) FILTER (WHERE d.oid IS NOT NULL) AS matched_rows,
       count(*) FILTER (WHERE d.oid IS NULL) AS missing_rows
FROM lookup_keys k LEFT JOIN (SELECT _id.oid AS oid FROM car_docs) d ON k._id = d.oid
GROUP BY list_file
"""

KEYS_LISTED_TWICE_SQL = """
SELECT _id AS key_id, count(*) AS times, count(DISTINCT list_file) AS lists
FROM lookup_keys WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) >= 2
"""

LISTED_DOCUMENTS_PER_MAKE_SQL = """
SELECT make, count(*) AS docs, count(*) FILTER (WHERE listed) AS listed, count(*) FILTER (WHERE NOT listed) AS unlisted
FROM (SELECT make, _id.oid IN (SELECT _id FROM lookup_keys WHERE _id IS NOT NULL) AS listed FROM car_docs)
GROUP BY make
"""

KEY_ROUTES_SQL = f"""
SELECT CASE WHEN d._id IS NOT NULL THEN 'matched' ELSE 'missing' END AS route, k._id AS key_id,
       CASE WHEN d._id IS NOT NULL THEN {doc_json_sql('d')} END AS value
FROM lookup_keys k LEFT JOIN car_docs d ON k._id = d._id.oid
"""

DOCUMENT_ROUTES_SQL = f"""
SELECT 'matched' AS route, d._id.oid AS oid, {doc_json_sql('d')} AS value
FROM lookup_keys k JOIN car_docs d ON k._id = d._id.oid
UNION ALL
SELECT 'unlisted', d._id.oid, {doc_json_sql('d')} FROM car_docs d
WHERE d._id.oid NOT IN (SELECT _id FROM lookup_keys WHERE _id IS NOT NULL)
"""

KEY_COLUMN_SQL = "SELECT _id FROM lookup_keys"

KEY_ROUTES_PER_LIST_SQL = """
WITH k AS (SELECT k.list_file, k._id AS key, d._id IS NOT NULL AS found FROM lookup_keys k LEFT JOIN car_docs d ON k._id = d._id.oid)
SELECT 'list' AS scope, list_file AS name, count(*) FILTER (WHERE found) AS matched,
       count(*) FILTER (WHERE NOT found) AS missing, NULL AS list_files
FROM k GROUP BY list_file
UNION ALL
(SELECT 'hot_key', key, count(*) FILTER (WHERE found), count(*) FILTER (WHERE NOT found), list_sort(list(DISTINCT list_file))
 FROM k WHERE key IS NOT NULL GROUP BY key ORDER BY count(*) DESC, key LIMIT 10)
"""

IDS_WITH_PREFIX_SQL = r"""
WITH k AS (SELECT _id AS key_id, count(*) AS times_listed,
                  translate(regexp_replace(_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'ABCDEF', 'abcdef') AS tidy
           FROM lookup_keys WHERE _id IS NOT NULL AND _id NOT IN (SELECT _id.oid FROM car_docs) GROUP BY _id)
SELECT key_id, times_listed, count(d._id) AS candidates, CASE WHEN count(d._id) = 1 THEN min(d._id.oid) END AS suggested_oid
FROM k LEFT JOIN car_docs d ON tidy <> '' AND starts_with(d._id.oid, tidy)
GROUP BY key_id, times_listed
"""
