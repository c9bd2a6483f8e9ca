"""Reports and jobs over the vehicle collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.endpoints import collection_files
from ferry.functions.objectid import wrap_object_id
from ferry.operators import collection as coll
from ferry.operators import merging
from ferry.operators.common import VEHICLE_FIELDS
from ferry.operators.repeats import COUNT, count_repeats, give_back_repeats
from ferry.plans import jobs
from ferry.plans.tables import FLAT_DOC_SCHEMA, docs, flat_docs, key_rows
from ferry.session import scratch_path, stage
from ferry.sinks.collection import write_collection
from ferry.sinks.files import csv_write
from ferry.sources.collection import read_collection
from ferry.sources.files import LOSSLESS_CSV_READ, csv_scan


def make_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per exact make text."""
    return coll.counts_by(docs(spark, folder), "make")


def records_created_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per UTC month of the creation time inside their ObjectId."""
    return coll.created_per_month(flat_docs(spark, folder))


def make_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Make texts that differ only in case or outer white space, grouped under one key,
    so per-make reports can be read with the variants in view."""
    return coll.spelling_variants(flat_docs(spark, folder), "make")


def duplicate_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Licence plates that two or more documents carry, with their ids."""
    return coll.shared_values(flat_docs(spark, folder), "licensePlate")


def content_duplicate_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fields repeat another document's under another id."""
    return coll.content_copies(flat_docs(spark, folder))


def preview_records(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` documents in id order."""
    return coll.first_by_id(flat_docs(spark, folder), n)


def sample_records_by_make(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable ten-percent sample within each make."""
    return coll.stratified_sample(flat_docs(spark, folder), "make", fraction, seed)


def approx_year_quantiles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile model year per make."""
    return coll.year_quantiles(flat_docs(spark, folder))


def collection_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The collection exported to CSV with flat ids, read back."""
    out = scratch_path(spark, "collection-to-csv")
    jobs.collection_to_csv(spark, docs(spark, folder), out)
    return csv_scan(spark, out, schema=FLAT_DOC_SCHEMA, **LOSSLESS_CSV_READ)


def collection_to_csv_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """The collection exported to one CSV sub-folder per make, read back with the make
    taken from the folder name."""
    out = scratch_path(spark, "collection-by-make")
    jobs.collection_to_csv(spark, docs(spark, folder), out, partition_by=["make"])
    schema = T.StructType([f for f in FLAT_DOC_SCHEMA.fields if f.name != "make"]
                          + [T.StructField("make", T.StringType())])
    return csv_scan(spark, out, schema=schema, **LOSSLESS_CSV_READ)


def records_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records without ids written to a CSV folder, read back."""
    out = scratch_path(spark, "records-to-csv")
    records = docs(spark, folder).select(*VEHICLE_FIELDS)
    jobs.records_to_csv(records, out)
    schema = T.StructType([f for f in FLAT_DOC_SCHEMA.fields if f.name != "_id"])
    return csv_scan(spark, out, schema=schema, **LOSSLESS_CSV_READ)


def records_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Records without ids inserted into a collection, each given a new ObjectId; read back."""
    out = collection_files(scratch_path(spark, "records-to-collection"))
    jobs.records_to_collection(docs(spark, folder).select(*VEHICLE_FIELDS), out)
    stored = read_collection(spark, out)
    return stored.select(F.col("_id.oid").alias("_id"), *VEHICLE_FIELDS)


def _tidy_plate(c):
    trimmed = F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def vehicle_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids grouped into components linked by shared plates across the
    collection and the feed files."""
    from ferry.functions.objectid import lower_hex
    from ferry.operators.identity import connected_ids
    from ferry.plans.tables import feed_rows

    doc_side = flat_docs(spark, folder).select(lower_hex(F.col("oid")).alias("id"),
                                               _tidy_plate("licensePlate").alias("plate"))
    feed_side = (feed_rows(spark, folder).where(F.col("_id").isNotNull())
                 .select(lower_hex(F.col("_id")).alias("id"), _tidy_plate("licensePlate").alias("plate")))
    edges = doc_side.unionByName(feed_side)
    return connected_ids(edges.select("id"), edges)


def merge_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The collection with one document for each vehicle held under several ids.

    The merged collection is stored, and the key lists are written with the ids that remain.
    """
    out = scratch_path(spark, "merge-documents")
    flat = flat_docs(spark, folder)
    groups = stage(merging.one_vehicle_groups(flat), "one-vehicle-groups")
    gone = stage(merging.merged_ids(flat, groups), "merged-ids")
    merged = stage(merging.merged_documents(flat, groups, gone), "merged-documents")
    write_collection(merged.select(wrap_object_id("oid").alias("_id"), *VEHICLE_FIELDS), collection_files(f"{out}/collection"))
    counted = stage(merging.repointed_keys(count_repeats(key_rows(spark, folder)), gone), "repointed-keys")
    csv_write(give_back_repeats(counted), f"{out}/key-lists")
    listed = counted.groupBy(F.col("_id").alias("oid")).agg(F.sum(COUNT).alias("listed"))
    return merged.join(listed, "oid", "left").withColumn("listed", F.coalesce("listed", F.lit(0)))


# Reference SQL (DuckDB, over the tables registered as views).
DOCUMENTS_PER_MAKE_SQL = "SELECT make, count(*) AS count FROM car_docs GROUP BY make"

DOCUMENTS_PER_CREATION_MONTH_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(CAST(('0x' || substr(_id.oid, 1, 8)) AS BIGINT) * 1000000)) AS DATE)
         AS month,
       count(*) AS docs
FROM car_docs WHERE regexp_full_match(_id.oid, '[0-9a-fA-F]{24}') GROUP BY 1
"""

MAKE_SPELLINGS_SQL = r"""
WITH per AS (SELECT make, lower(regexp_replace(make, '^\s+|\s+$', '', 'g')) AS make_key, count(*) AS docs
             FROM car_docs GROUP BY make)
SELECT make, make_key, docs, count(*) OVER (PARTITION BY make_key) AS spellings,
       sum(docs) OVER (PARTITION BY make_key) AS key_docs
FROM per
"""

SHARED_PLATES_SQL = """
SELECT licensePlate, count(*) AS docs, list_sort(list(_id.oid)) AS oids FROM car_docs
WHERE licensePlate IS NOT NULL GROUP BY licensePlate HAVING count(*) >= 2
"""

CONTENT_COPIES_SQL = """
SELECT _id.oid AS oid, min(_id.oid) OVER w AS first_oid, count(*) OVER w AS group_size FROM car_docs
WINDOW w AS (PARTITION BY licensePlate, make, model, year)
QUALIFY count(*) OVER w >= 2
"""

FIRST_TWENTY_BY_ID_SQL = """
SELECT _id.oid AS oid, licensePlate, make, model, year FROM car_docs ORDER BY oid LIMIT 20
"""

FLAT_DOCUMENTS_SQL = "SELECT _id.oid AS _id, licensePlate, make, model, year FROM car_docs"

FLAT_DOCUMENTS_MAKE_LAST_SQL = "SELECT _id.oid AS _id, licensePlate, model, year, make FROM car_docs"

VEHICLE_FIELDS_SQL = "SELECT licensePlate, make, model, year FROM car_docs"
