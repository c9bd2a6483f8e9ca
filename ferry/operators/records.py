"""Agreement among the rows of a directory of feed files.

A record is a tuple of columns compared exactly (case and spaces count) with
nulls equal to nulls, which is how ``groupBy`` groups. Every operator here is
one aggregation: Spark combines map-side first, so a record repeated in a third
of all rows still leaves each task only one partial count to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.jsonenc import record_json
from ferry.operators.common import check_free, q


def occurrence_counts(df: DataFrame, cols: list[str], count_col: str = "count") -> DataFrame:
    """One row per distinct record with the number of rows equal to it."""
    check_free(df.select(*[q(c) for c in cols]), count_col)
    return df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_col))


def rows_with_count(df: DataFrame, cols: list[str], n: int = 3) -> DataFrame:
    """Distinct records seen in exactly ``n`` rows (repeats inside one file count)."""
    return (occurrence_counts(df, cols, "__n").where(F.col("__n") == n).drop("__n"))


def rows_without_count(df: DataFrame, cols: list[str], n: int = 3) -> DataFrame:
    """Distinct records seen fewer or more than ``n`` times."""
    return (occurrence_counts(df, cols, "__n").where(F.col("__n") != n).drop("__n"))


def route_by_count(df: DataFrame, cols: list[str], n: int = 3, route_col: str = "route") -> DataFrame:
    """Each distinct record once, routed 'common' when seen exactly ``n`` times, else 'other'.

    Both routes come from one count, so one shuffle serves both sinks.
    """
    counted = occurrence_counts(df, cols, "__n")
    return counted.select(*[q(c) for c in cols],
                          F.when(F.col("__n") == n, "common").otherwise("other").alias(route_col))


def distinct_records(df: DataFrame, cols: list[str]) -> DataFrame:
    """One copy of each distinct record."""
    return df.select(*[q(c) for c in cols]).distinct()


def duplicate_records(df: DataFrame, cols: list[str], count_col: str = "count") -> DataFrame:
    """Records seen in two or more rows, with their number of rows."""
    return occurrence_counts(df, cols, count_col).where(F.col(count_col) > 1)


def records_in_files(df: DataFrame, cols: list[str], file_col: str) -> DataFrame:
    """Per distinct record: ``files`` (distinct files holding it) and ``rows``.

    Counting first per (record, file) removes in-file repeats map-side, so the
    distinct-file count needs no separate distinct aggregation.
    """
    per_file = df.groupBy(*[q(c) for c in cols], q(file_col)).agg(F.count(F.lit(1)).alias("__rows"))
    return per_file.groupBy(*[q(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("files"), F.sum("__rows").alias("rows"))


def rows_in_at_least_k_files(df: DataFrame, cols: list[str], file_col: str, k: int = 2) -> DataFrame:
    """Records that at least ``k`` distinct files agree on, with ``files`` and ``rows``."""
    return records_in_files(df, cols, file_col).where(F.col("files") >= k)


def rows_in_every_file(df: DataFrame, cols: list[str], file_col: str) -> DataFrame:
    """Records present in every file of the table, however often inside a file."""
    total = df.agg(F.countDistinct(q(file_col)).alias("__all_files"))
    counted = records_in_files(df, cols, file_col)
    # The file total is one row, so broadcasting it is bounded whatever the input size.
    return (counted.join(F.broadcast(total), F.col("files") == F.col("__all_files"), "inner")
            .select(*[q(c) for c in cols]))


def record_messages(df: DataFrame, cols: list[str]) -> DataFrame:
    """The records with ``value``: their JSON text, fields in the given order."""
    return df.withColumn("value", record_json(*[q(c) for c in cols]))


def feed_file_profile(feed: DataFrame, docs_oids: DataFrame, cols: list[str], file_col: str,
                      oid_col: str = "oid") -> DataFrame:
    """Per file: rows, distinct records, repeated rows, rows with a null field, unknown ids.

    Rows are first collapsed per (file, record); only those distinct pairs meet the
    document ids in the join, so repeats and hot ids do not widen the join.
    """
    id_col = cols[0]
    per_record = feed.groupBy(q(file_col), *[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
    known = docs_oids.select(F.col(oid_col).alias("__oid")).distinct()
    joined = per_record.join(known, per_record[id_col] == F.col("__oid"), "left")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return joined.groupBy(q(file_col)).agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(any_null, F.col("__n")).otherwise(0)).alias("null_fields"),
        F.sum(F.when(F.col("__oid").isNull(), F.col("__n")).otherwise(0)).alias("unknown_ids"),
    )
