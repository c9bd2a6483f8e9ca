"""Reports and jobs over the rows of the CSV feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.endpoints import collection_files, topic_files
from ferry.operators import records, validation
from ferry.operators.common import RECORD_COLUMNS
from ferry.operators.sqlview import query_table
from ferry.operators.trust import feed_claims, settle_claims
from ferry.plans import jobs
from ferry.plans.sqltext import record_json_sql
from ferry.plans.tables import flat_docs, feed_rows
from ferry.session import scratch_path, stage
from ferry.sinks.files import csv_write

FILE = "source_file"


def row_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct feed record occurs across all files."""
    return records.occurrence_counts(feed_rows(spark, folder), RECORD_COLUMNS)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct feed record."""
    return records.distinct_records(feed_rows(spark, folder), RECORD_COLUMNS)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that occur more than once, with their number of rows."""
    return records.duplicate_records(feed_rows(spark, folder), RECORD_COLUMNS)


def rows_in_every_file(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records present in every file, however often inside a file."""
    return records.rows_in_every_file(feed_rows(spark, folder), RECORD_COLUMNS, FILE)


def rows_in_at_least_k_files(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Feed records that at least ``k`` files agree on, with files and rows."""
    return records.rows_in_at_least_k_files(feed_rows(spark, folder), RECORD_COLUMNS, FILE, k)


def route_common_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records seen exactly three times to CSV, all others to a topic."""
    out = scratch_path(spark, "route-common-rows")
    return jobs.route_common_rows(spark, feed_rows(spark, folder).drop(FILE),
                                  topic=topic_files(f"{out}/topic"), out_path=f"{out}/common")


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: rows, distinct records, repeats, rows with nulls, unknown ids."""
    return records.feed_file_profile(feed_rows(spark, folder), flat_docs(spark, folder).select("oid"),
                                     RECORD_COLUMNS, FILE)


def encode_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each whole feed row, all six columns, as one JSON text."""
    return jobs.encode_rows(feed_rows(spark, folder))


def cast_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with ``year`` as an integer, read without guessing."""
    return validation.cast_year(feed_rows(spark, folder))


def validate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows checked for a well-formed id and readable year; valid rows become the
    clean table, the others go to quarantine with their reason."""
    out = scratch_path(spark, "validate-feed-rows")
    checked = stage(validation.feed_row_check(feed_rows(spark, folder)), "checked-feed")
    csv_write(checked.where("valid").drop("valid", "reason"), f"{out}/clean")
    csv_write(checked.where(~F.col("valid")).drop("valid"), f"{out}/quarantine")
    return checked


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """A type for each feed column, inferred from all of its values."""
    return validation.infer_types(feed_rows(spark, folder), RECORD_COLUMNS)


def inspect_csv(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Twenty feed rows with the column types inferred from all values.

    The inferred types (one small row per column) are brought to the driver to
    build the casts; the rows themselves are never collected.
    """
    rows = feed_rows(spark, folder).select(*RECORD_COLUMNS)
    types = {r["column"]: r["type"] for r in validation.infer_types(rows, RECORD_COLUMNS).collect()}
    return validation.apply_types(rows, types).limit(n)


def csv_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows loaded into a document collection keyed by their id as an ObjectId."""
    out = scratch_path(spark, "csv-to-collection")
    return jobs.csv_to_collection(spark, feed_rows(spark, folder), collection_files(f"{out}/collection"),
                                  mode="upsert")


def feed_collection_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the feeds confirm, contradict or lack, and which feed ids are new."""
    from ferry.operators.collection import feed_diff
    return feed_diff(feed_rows(spark, folder), flat_docs(spark, folder))


#: How far the feeds agree on each make: its distinct records, and those that occur exactly three times.
AGREEMENT_PER_MAKE = """
SELECT make, count(*) AS records, count_if(times = 3) AS common
FROM (SELECT _id, licensePlate, make, model, year, count(*) AS times FROM feeds GROUP BY ALL)
GROUP BY make
"""


def query_feeds(spark: SparkSession, folder: str, question: str) -> DataFrame:
    """The answer to a question put as SQL text, which names the feed rows ``feeds``."""
    return query_table(feed_rows(spark, folder), "feeds", question)


def agreement_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct records the feeds hold for each make, and how many of them are common."""
    return query_feeds(spark, folder, AGREEMENT_PER_MAKE)


def settle_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The value to believe where feed files contradict each other; each file's final trust is written too."""
    settled, trust = settle_claims(feed_claims(feed_rows(spark, folder)))
    csv_write(trust, scratch_path(spark, "feed-file-trust"))
    return settled


# Reference SQL (DuckDB, over the tables registered as views).
_REC = "_id, licensePlate, make, model, year"

RECORD_COUNTS_SQL = f"SELECT {_REC}, count(*) AS count FROM car_files GROUP BY ALL"

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {_REC} FROM car_files"

REPEATED_RECORDS_SQL = f"SELECT {_REC}, count(*) AS count FROM car_files GROUP BY ALL HAVING count(*) > 1"

RECORDS_IN_ALL_FILES_SQL = f"""
SELECT {_REC} FROM car_files GROUP BY ALL
HAVING count(DISTINCT source_file) = (SELECT count(DISTINCT source_file) FROM car_files)
"""

RECORDS_IN_TWO_FILES_SQL = f"""
SELECT {_REC}, count(DISTINCT source_file) AS files, count(*) AS rows FROM car_files GROUP BY ALL
HAVING count(DISTINCT source_file) >= 2
"""

RECORDS_SEEN_THREE_TIMES_SQL = f"""
SELECT {_REC}, {record_json_sql(RECORD_COLUMNS)} AS value
FROM (SELECT {_REC}, count(*) AS n FROM car_files GROUP BY ALL) WHERE n = 3
"""

RECORDS_ROUTED_BY_COUNT_SQL = f"""
SELECT {_REC}, CASE WHEN n = 3 THEN 'common' ELSE 'other' END AS route,
       CASE WHEN n <> 3 THEN {record_json_sql(RECORD_COLUMNS)} END AS value
FROM (SELECT {_REC}, count(*) AS n FROM car_files GROUP BY ALL)
"""

ALL_FEED_RECORDS_SQL = f"SELECT {_REC} FROM car_files"

FEED_RECORD_MESSAGES_SQL = f"SELECT {record_json_sql(RECORD_COLUMNS)} AS value FROM car_files"

FEED_ROW_MESSAGES_SQL = f"SELECT {record_json_sql(['source_file'] + RECORD_COLUMNS)} AS value FROM car_files"

FEED_ROWS_WITH_INT_YEAR_SQL = """
SELECT source_file, _id, licensePlate, make, model,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year
FROM car_files
"""

FEED_ROW_CHECK_SQL = """
SELECT source_file, _id, licensePlate, make, model, year, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN _id IS NULL OR NOT regexp_full_match(_id, '[0-9a-fA-F]{24}') THEN 'bad_id'
                 WHEN year IS NOT NULL AND NOT (regexp_full_match(trim(year), '[+-]?[0-9]+')
                      AND TRY_CAST(trim(year) AS INTEGER) IS NOT NULL) THEN 'bad_year' END AS reason
  FROM car_files)
"""

FEED_FILE_PROFILE_SQL = f"""
WITH f AS (SELECT source_file, {_REC}, count(*) AS n FROM car_files GROUP BY ALL)
SELECT source_file, sum(n) AS rows, count(*) AS distinct_records, sum(n) - count(*) AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE _id IS NULL OR licensePlate IS NULL OR make IS NULL OR model IS NULL
                               OR year IS NULL), 0) AS null_fields,
       coalesce(sum(n) FILTER (WHERE _id IS NULL OR _id NOT IN (SELECT _id.oid FROM car_docs)), 0) AS unknown_ids
FROM f GROUP BY source_file
"""

FEED_AGAINST_COLLECTION_SQL = """
WITH f AS (SELECT translate(_id, 'ABCDEF', 'abcdef') AS id, licensePlate, make, model, year
           FROM car_files WHERE _id IS NOT NULL),
     d AS (SELECT translate(_id.oid, 'ABCDEF', 'abcdef') AS id, licensePlate, make, model,
                  CAST(year AS VARCHAR) AS year FROM car_docs),
     j AS (SELECT f.id, (f.licensePlate IS NOT DISTINCT FROM d.licensePlate AND f.make IS NOT DISTINCT FROM d.make
                         AND f.model IS NOT DISTINCT FROM d.model AND f.year IS NOT DISTINCT FROM d.year) AS agree,
                  d.id IS NOT NULL AS has_doc
           FROM f LEFT JOIN d ON f.id = d.id),
     fa AS (SELECT id, count(*) AS n, bool_and(agree) AS all_agree FROM j GROUP BY id)
SELECT coalesce(fa.id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'new' WHEN fa.id IS NULL THEN 'absent'
            WHEN fa.all_agree THEN 'same' ELSE 'changed' END AS status,
       coalesce(fa.n, 0) AS feed_rows
FROM fa FULL OUTER JOIN d ON fa.id = d.id
"""

RECORDS_AGREED_PER_MAKE_SQL = f"""
SELECT make, count(*) AS records, count(*) FILTER (WHERE n = 3) AS common
FROM (SELECT {_REC}, count(*) AS n FROM car_files GROUP BY ALL) GROUP BY make
"""
