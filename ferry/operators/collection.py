"""Summaries, samples and comparisons of the vehicle collection.

Documents are read flat: ``oid`` (the ObjectId text) then the vehicle fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.objectid import creation_seconds, lower_hex
from ferry.operators.common import VEHICLE_FIELDS, flat_documents, id_text, q
from ferry.session import stage


def counts_by(docs: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Documents per exact value of ``col`` (null is one group)."""
    return docs.groupBy(q(col)).agg(F.count(F.lit(1)).alias(count_col))


def created_per_month(docs_flat: DataFrame, oid_col: str = "oid") -> DataFrame:
    """Documents per UTC calendar month of the creation second embedded in their id.

    Ids that are not 24 hex digits are left out.
    """
    seconds = creation_seconds(F.col(oid_col))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return (docs_flat.where(seconds.isNotNull())
            .groupBy(F.trunc(day, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("docs")))


def shared_values(docs_flat: DataFrame, col: str, oid_col: str = "oid") -> DataFrame:
    """Non-null values of ``col`` that two or more documents carry, with ``docs`` and the
    sorted list of their ids in ``oids``. The list is the result itself, so it is
    as long as the group; everything before it is combined map-side."""
    return (docs_flat.where(q(col).isNotNull()).groupBy(q(col))
            .agg(F.count(F.lit(1)).alias("docs"), F.sort_array(F.collect_list(oid_col)).alias("oids"))
            .where(F.col("docs") >= 2))


def spelling_variants(docs_flat: DataFrame, col: str = "make") -> DataFrame:
    """Each distinct text of ``col`` with its tidy key (outer white space removed,
    lower-cased), its documents, how many spellings share the key and their documents.

    Both aggregations run over distinct values only, after the documents have been
    counted map-side, so a value held by most documents costs nothing extra.
    """
    per = (docs_flat.groupBy(q(col)).agg(F.count(F.lit(1)).alias("docs"))
           .withColumn(f"{col}_key", F.lower(F.regexp_replace(q(col), r"^\s+|\s+$", ""))))
    keyed = (per.groupBy(F.col(f"{col}_key").alias("__key"))
             .agg(F.count(F.lit(1)).alias("spellings"), F.sum("docs").alias("key_docs")))
    joined = per.join(keyed, F.col(f"{col}_key").eqNullSafe(F.col("__key")), "inner")
    return joined.select(q(col), f"{col}_key", "docs", "spellings", "key_docs")


def content_copies(docs_flat: DataFrame, fields: list[str] = VEHICLE_FIELDS, oid_col: str = "oid") -> DataFrame:
    """Documents whose fields (nulls equal) repeat another document's under another id:
    ``oid``, ``first_oid`` (smallest id of the group) and ``group_size``.

    Groups are found by one aggregation; the documents are then joined to the
    groups of two or more with a null-safe equi-join on the fields.
    """
    groups = (docs_flat.groupBy(*[q(c) for c in fields])
              .agg(F.min(oid_col).alias("first_oid"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    g = groups.select(*[q(c).alias(f"__g_{c}") for c in fields], "first_oid", "group_size")
    cond = None
    for c in fields:
        term = q(c).eqNullSafe(F.col(f"__g_{c}"))
        cond = term if cond is None else cond & term
    return docs_flat.join(g, cond, "inner").select(F.col(oid_col).alias("oid"), "first_oid", "group_size")


def first_by_id(docs_flat: DataFrame, n: int = 20, oid_col: str = "oid") -> DataFrame:
    """The ``n`` documents with the smallest ids (a distributed take-ordered)."""
    return docs_flat.orderBy(F.col(oid_col).asc()).limit(n)


def stratified_sample(docs_flat: DataFrame, strata_col: str, fraction: float = 0.1, seed: int = 7,
                      oid_col: str = "oid", buckets: int = 4096) -> DataFrame:
    """A repeatable ``fraction`` of each stratum (null is one stratum).

    Each document gets a uniform number from a seeded hash of its id. Documents are
    counted exactly per stratum and bucket of that number; the counts give each
    stratum's cut-off, so the sample stays close to ``fraction`` and does not depend
    on how the input is split. The cut-offs are written first: where they are few,
    Spark sees it and joins them without shuffling the documents.
    """
    u = F.xxhash64(F.lit(seed), F.col(oid_col)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    counts = docs_flat.groupBy(q(strata_col).alias("__s"), F.floor(u * buckets).alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"))
    stratum = Window.partitionBy("__s")
    cuts = counts.withColumns({
        "__before": F.sum("__n").over(stratum.orderBy("__b")) - F.col("__n"),
        "__wanted": F.sum("__n").over(stratum) * F.lit(float(fraction)),
    }).where("__before < __wanted and __wanted <= __before + __n").select(
        "__s", ((F.col("__b") + (F.col("__wanted") - F.col("__before")) / F.col("__n")) / buckets).alias("__cut"))
    joined = docs_flat.join(stage(cuts, "sample-cuts"), q(strata_col).eqNullSafe(F.col("__s")))
    return joined.where(u < F.col("__cut")).select(*[q(c) for c in docs_flat.columns])


def year_quantiles(docs_flat: DataFrame, group_col: str = "make", value_col: str = "year",
                   accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and approximate median and 90th percentile (rank error
    about 1/``accuracy`` of the count)."""
    present = docs_flat.where(q(group_col).isNotNull() & q(value_col).isNotNull())
    agg = present.groupBy(q(group_col)).agg(
        F.count(F.lit(1)).alias("docs"),
        F.percentile_approx(q(value_col), [0.5, 0.9], accuracy).alias("__q"))
    return agg.select(q(group_col), "docs", F.col("__q")[0].cast("int").alias("p50"),
                      F.col("__q")[1].cast("int").alias("p90"))


def field_drift(latest: DataFrame, docs_flat: DataFrame, fields: list[str] = VEHICLE_FIELDS) -> DataFrame:
    """Per published id: 'no_doc', 'same' or 'changed', with the differing field names."""
    d = docs_flat.select(F.col("oid").alias("__doc"), *[q(c).alias(f"__d_{c}") for c in fields])
    joined = latest.join(d, F.col("oid") == F.col("__doc"), "left_outer")
    diffs = F.filter(F.array(*[F.when(~q(c).eqNullSafe(F.col(f"__d_{c}")), F.lit(c)) for c in fields]),
                     lambda x: x.isNotNull())
    exists = F.col("__doc").isNotNull()
    return joined.select(
        "oid",
        F.when(~exists, "no_doc").when(F.size(diffs) == 0, "same").otherwise("changed").alias("status"),
        F.when(exists, diffs).alias("changed_fields"),
    )


def feed_diff(feed: DataFrame, docs_flat: DataFrame) -> DataFrame:
    """Feed rows against documents by id (A-F lower-cased; null feed ids left out).

    ``status``: 'same' (every feed row agrees), 'changed', 'absent' (no feed row) or
    'new' (no document); ``feed_rows`` counts the feed rows of the id. Feed rows are
    first collapsed per distinct (id, fields), then one full outer join meets
    the documents.
    """
    per_record = (feed.where(F.col("_id").isNotNull())
                  .groupBy(lower_hex(F.col("_id")).alias("id"), *[q(c) for c in VEHICLE_FIELDS])
                  .agg(F.count(F.lit(1)).alias("__n")))
    d = docs_flat.select(lower_hex(F.col("oid")).alias("__doc"),
                         *[q(c).alias(f"__d_{c}") for c in VEHICLE_FIELDS])
    joined = per_record.join(d, F.col("id") == F.col("__doc"), "full_outer")
    agree = (F.col("licensePlate").eqNullSafe(F.col("__d_licensePlate"))
             & F.col("make").eqNullSafe(F.col("__d_make"))
             & F.col("model").eqNullSafe(F.col("__d_model"))
             & F.col("year").eqNullSafe(F.col("__d_year").cast("string")))
    per_id = joined.groupBy(F.coalesce("id", "__doc").alias("id")).agg(
        F.sum(F.coalesce(F.col("__n"), F.lit(0))).cast("bigint").alias("feed_rows"),
        F.max(F.col("__doc").isNotNull()).alias("__has_doc"),
        F.min(F.when(F.col("__n").isNotNull(), agree)).alias("__all_agree"))
    status = (F.when(~F.col("__has_doc"), "new")
              .when(F.col("feed_rows") == 0, "absent")
              .when(F.col("__all_agree"), "same").otherwise("changed"))
    return per_id.select("id", status.alias("status"), "feed_rows")


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every document of ``after``, flat, with its ``change`` against ``before``.

    ``change`` is 'inserted', 'updated' (some field differs) or 'unchanged'.
    """
    old = before.select(id_text(before).alias("__old"), F.struct(*[q(c) for c in VEHICLE_FIELDS]).alias("__fields"))
    new = flat_documents(after)
    same = F.struct(*[q(c) for c in VEHICLE_FIELDS]).eqNullSafe(F.col("__fields"))
    return new.join(old, F.col("oid") == F.col("__old"), "left").select(
        *new.columns, F.when(F.col("__old").isNull(), "inserted").when(same, "unchanged").otherwise("updated").alias("change"))
