"""Merge documents that hold one vehicle under several ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.objectid import KEY_TRIM_PATTERN
from ferry.operators.common import VEHICLE_FIELDS, q


def tidy_text(column: str) -> Column:
    """A value to compare by: no outer white space, A-Z lower-cased, null if nothing is left."""
    text = F.translate(F.regexp_replace(F.col(column).cast("string"), KEY_TRIM_PATTERN, ""), ascii_uppercase, ascii_lowercase)
    return F.nullif(text, F.lit(""))


def one_vehicle_groups(docs_flat: DataFrame) -> DataFrame:
    """Documents that share a plate and contradict each other in no field, as one record for each ``plate``.

    ``oid`` is the smallest id. A field comes from the member with the smallest id that has it. All of it
    is combined within each task first, so a plate on very many documents costs a task one row.
    """
    merged = [F.min(F.when(tidy_text(c).isNotNull(), F.struct("oid", c)))[c].alias(c) for c in VEHICLE_FIELDS]
    agreed = F.lit(True)
    for c in VEHICLE_FIELDS[1:]:
        agreed = agreed & F.coalesce(F.min(tidy_text(c)) == F.max(tidy_text(c)), F.lit(True))
    return docs_flat.withColumn("plate", tidy_text("licensePlate")).where("plate is not null").groupBy("plate").agg(
        F.min("oid").alias("oid"), *merged, F.count("*").alias("__members"), agreed.alias("__agreed")).where(
        "__members > 1 and __agreed").drop("__members", "__agreed")


def merged_ids(docs_flat: DataFrame, groups: DataFrame) -> DataFrame:
    """Each id that a merge takes away (``gone``) with the one that remains (``oid``)."""
    members = docs_flat.select(F.col("oid").alias("gone"), tidy_text("licensePlate").alias("plate"))
    return members.join(groups.select("plate", "oid"), "plate").where("gone != oid").select("gone", "oid")


def merged_documents(docs_flat: DataFrame, groups: DataFrame, gone: DataFrame) -> DataFrame:
    """The collection after the merge, with the ids that went into each document as ``merged_oids``."""
    lists = gone.groupBy("oid").agg(F.array_sort(F.collect_list("gone")).alias("merged_oids"))
    touched = gone.select(F.col("gone").alias("oid")).union(groups.select("oid"))
    alone = docs_flat.join(touched, "oid", "left_anti").withColumn("merged_oids", F.array().cast("array<string>"))
    return groups.join(lists, "oid").select("oid", *VEHICLE_FIELDS, "merged_oids").unionByName(alone)


def repointed_keys(keys: DataFrame, gone: DataFrame, key_col: str = "_id") -> DataFrame:
    """Key rows with ids that a merge took away replaced by those that remain."""
    moved = keys.join(gone.select("gone", F.col("oid").alias("__new")), q(key_col) == F.col("gone"), "left")
    return moved.withColumn(key_col, F.coalesce("__new", q(key_col))).select(*[q(c) for c in keys.columns])
