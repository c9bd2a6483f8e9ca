"""Key lists against a document collection.

Keys match a document when their text equals the document's ObjectId text
exactly: nothing is trimmed, case counts and a null key matches nothing (a
plain equi-join never matches null). Record ids are unique, so a join never
multiplies a key row; a key listed n times yields n rows.

The id may be an ObjectId struct, plain text or a whole number; with numbers, a key matches by
its value, so leading zeros do not matter and other text is a missing key.

Scale: a key list may repeat one hot id, or null, in a large share of its rows. Equal key rows are
counted first, meet the collection once and are given back afterwards (``repeats``), so each
input is read once and no key reaches the join in bulk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from ferry.functions.jsonenc import record_json
from ferry.functions.numbers import strict_int
from ferry.functions.objectid import is_object_id, normalize_object_id, LOWER_OBJECT_ID_PATTERN
from ferry.operators.common import VEHICLE_FIELDS, flat_documents, id_text, q
from ferry.operators.repeats import COUNT, count_repeats, give_back_repeats
from ferry.session import stage


def named_id(docs: DataFrame, key: Column) -> Column:
    """The id text that a key names: the key itself, or with numeric ids its number (null if it is none)."""
    if isinstance(docs.schema["_id"].dataType, IntegralType):
        return strict_int(key, trim_spaces=True, bits=64).cast("string")
    return key


def same_id(docs: DataFrame, key: Column, doc_id: str) -> Column:
    """Whether a key text names the document whose id text is in the column ``doc_id``."""
    return named_id(docs, key) == F.col(doc_id)


def distinct_keys(keys: DataFrame, docs: DataFrame, key_col: str = "_id") -> DataFrame:
    """The distinct ids that the keys name, as ``__key`` (combined map-side before the shuffle)."""
    return keys.select(named_id(docs, q(key_col)).alias("__key")).where(F.col("__key").isNotNull()).distinct()


def keys_left_outer(keys: DataFrame, docs: DataFrame, key_col: str = "_id") -> DataFrame:
    """Every key row with its document's fields, or nulls when no document has that id.

    Output: the key columns, then ``oid`` and the vehicle fields.
    """
    flat = flat_documents(docs)
    return give_back_repeats(count_repeats(keys).join(flat, same_id(docs, q(key_col), "oid"), "left_outer"))


def route_keys(keys: DataFrame, docs: DataFrame, key_col: str = "_id", fields: list[str] = VEHICLE_FIELDS) -> DataFrame:
    """Each key row once: 'matched' with its document as JSON (``_id``, then ``fields``), or 'missing'.

    Output: ``route``, ``key_id``, ``value``.
    """
    listed = count_repeats(keys.select(q(key_col).alias("key_id")))
    found = docs.select(id_text(docs).alias("__doc_id"), record_json(*[q(c) for c in ["_id", *fields]]).alias("value"))
    joined = listed.join(found, same_id(docs, F.col("key_id"), "__doc_id"), "left_outer")
    return give_back_repeats(joined.select(
        F.when(F.col("__doc_id").isNotNull(), "matched").otherwise("missing").alias("route"), "key_id", "value", COUNT))


def route_documents(keys: DataFrame, docs: DataFrame, key_col: str = "_id", keep_document: bool = False) -> DataFrame:
    """Documents against key rows: 'matched' once per naming key row, 'unlisted' once per
    document that no key names. Output: ``route``, ``oid``, ``value``.

    ``keep_document`` adds the whole document of unlisted rows as ``document``.
    """
    listed = count_repeats(keys.where(q(key_col).isNotNull()).select(q(key_col).alias("__key")))
    stored = docs.select(id_text(docs).alias("oid"), F.struct(*[q(c) for c in docs.columns]).alias("document"))
    joined = stored.join(listed, same_id(docs, F.col("__key"), "oid"), "left_outer")
    unlisted = F.col(COUNT).isNull()
    value = record_json(*[F.col("document").getField(c).alias(c) for c in ["_id", *VEHICLE_FIELDS]])
    routed = give_back_repeats(joined.select(
        F.when(unlisted, "unlisted").otherwise("matched").alias("route"), "oid", value.alias("value"),
        F.when(unlisted, F.col("document")).alias("document"), F.coalesce(COUNT, F.lit(1).cast("long")).alias(COUNT)))
    return routed if keep_document else routed.drop("document")


def documents_named(keys: DataFrame, docs: DataFrame, key_col: str = "_id") -> DataFrame:
    """Each document named by at least one key, once (semi join on the distinct keys)."""
    flat = flat_documents(docs)
    return flat.join(distinct_keys(keys, docs, key_col), flat["oid"] == F.col("__key"), "left_semi")


def both_directions(keys: DataFrame, docs: DataFrame, key_col: str = "_id") -> DataFrame:
    """One row per distinct non-null key and per unlisted document.

    ``status`` is 'matched', 'missing' or 'unlisted'; ``times_listed`` counts the key's
    rows (0 for unlisted). Keys are counted map-side, then one full outer join
    against the ids pairs the two directions.
    """
    counted = (keys.where(q(key_col).isNotNull()).groupBy(q(key_col).alias("__key"))
               .agg(F.count(F.lit(1)).alias("times_listed")))
    ids = docs.select(id_text(docs).alias("__oid"))
    joined = counted.join(ids, same_id(docs, F.col("__key"), "__oid"), "full_outer")
    return joined.select(
        F.coalesce("__key", "__oid").alias("id"),
        F.when(F.col("__key").isNull(), "unlisted")
         .when(F.col("__oid").isNull(), "missing").otherwise("matched").alias("status"),
        F.coalesce(F.col("times_listed"), F.lit(0).cast("bigint")).alias("times_listed"),
    )


def normalized_routes(keys: DataFrame, docs: DataFrame, key_col: str = "_id",
                      extra_cols: list[str] | None = None) -> DataFrame:
    """Key rows reconciled after trimming outer white space and lower-casing A-F.

    ``route`` is 'invalid' (null, or not 24 lower-case hex digits after tidying where ids are
    ObjectIds, or no number where they are numbers), 'matched' or 'missing'; ``oid`` is the matched document's id.
    """
    extra = [q(c) for c in (extra_cols or [])]
    tidy = keys.select(*extra, q(key_col).alias("key_id"),
                       normalize_object_id(q(key_col)).alias("norm_id"))
    ids = docs.select(id_text(docs).alias("__oid"))
    joined = count_repeats(tidy).join(ids, same_id(docs, F.col("norm_id"), "__oid"), "left_outer")
    valid = F.col("norm_id").rlike(LOWER_OBJECT_ID_PATTERN) if isinstance(docs.schema["_id"].dataType, StructType) \
        else named_id(docs, F.col("norm_id")).isNotNull()
    return give_back_repeats(joined.select(
        *extra, "key_id", "norm_id",
        F.when(F.col("norm_id").isNull() | ~valid, "invalid")
         .when(F.col("__oid").isNotNull(), "matched").otherwise("missing").alias("route"),
        F.col("__oid").alias("oid"), COUNT,
    ))


def key_list_profile(keys: DataFrame, docs: DataFrame, key_col: str = "_id",
                     file_col: str = "list_file") -> DataFrame:
    """Per key-list file: rows, null keys, distinct keys, repeats, malformed, matched, missing.

    Rows are collapsed per (file, key) before meeting the document ids.
    """
    per_key = keys.groupBy(q(file_col), q(key_col).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    ids = docs.select(id_text(docs).alias("__oid"))
    joined = per_key.join(ids, same_id(docs, F.col("__key"), "__oid"), "left_outer")
    n = F.col("__n")
    key = F.col("__key")
    rows = F.sum(n)
    nulls = F.sum(F.when(key.isNull(), n).otherwise(0))
    distinct = F.count(key)
    matched = F.sum(F.when(F.col("__oid").isNotNull(), n).otherwise(0))
    return joined.groupBy(q(file_col)).agg(
        rows.alias("rows"),
        nulls.alias("null_keys"),
        distinct.alias("distinct_keys"),
        (rows - nulls - distinct).alias("repeated_rows"),
        F.sum(F.when(key.isNotNull() & ~is_object_id(key), n).otherwise(0)).alias("malformed"),
        matched.alias("matched_rows"),
        (rows - matched).alias("missing_rows"),
    )


def repeated_keys(keys: DataFrame, key_col: str = "_id", file_col: str = "list_file") -> DataFrame:
    """Non-null keys listed in two or more rows: ``times`` and distinct ``lists``."""
    per_file = (keys.where(q(key_col).isNotNull())
                .groupBy(q(key_col).alias("key_id"), q(file_col).alias("__file"))
                .agg(F.count(F.lit(1)).alias("__n")))
    return (per_file.groupBy("key_id")
            .agg(F.sum("__n").alias("times"), F.count(F.lit(1)).alias("lists"))
            .where(F.col("times") >= 2))


def listed_per_make(docs: DataFrame, keys: DataFrame, key_col: str = "_id") -> DataFrame:
    """Per make: documents, listed documents and unlisted documents."""
    listed = distinct_keys(keys, docs, key_col)
    d = docs.select(id_text(docs).alias("__oid"), "make")
    joined = d.join(listed, F.col("__oid") == F.col("__key"), "left_outer")
    is_listed = F.col("__key").isNotNull()
    return joined.groupBy("make").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(F.when(is_listed, 1).otherwise(0)).cast("bigint").alias("listed"),
        F.sum(F.when(is_listed, 0).otherwise(1)).cast("bigint").alias("unlisted"),
    )


def routes_per_list(keys: DataFrame, docs: DataFrame, key_col: str = "_id", file_col: str = "list_file",
                    hottest: int = 10) -> DataFrame:
    """Matched and missing key rows per key-list file, and for the keys listed most often.

    ``scope`` is 'list' (``name`` is the file) or 'hot_key' (``name`` is the key, ``list_files`` the
    files that list it, sorted). Rows are counted once per file and key, looked up, and written;
    both grains are sums over that table.
    """
    counted = keys.groupBy(q(file_col).alias("file"), q(key_col).alias("key")).agg(F.count("*").alias("n"))
    ids = docs.select(id_text(docs).alias("__oid"))
    found = F.col("__oid").isNotNull()
    routed = stage(counted.join(ids, same_id(docs, F.col("key"), "__oid"), "left").select(
        "file", "key", F.when(found, F.col("n")).otherwise(0).alias("matched"),
        F.when(found, 0).otherwise(F.col("n")).alias("missing")), "routes-per-list")
    sums = [F.sum("matched").alias("matched"), F.sum("missing").alias("missing")]
    per_list = routed.groupBy("file").agg(*sums).select(
        F.lit("list").alias("scope"), F.col("file").alias("name"), "matched", "missing",
        F.lit(None).cast("array<string>").alias("list_files"))
    hot = routed.where("key is not null").groupBy("key").agg(*sums).orderBy(
        F.desc(F.col("matched") + F.col("missing")), "key").limit(hottest)
    # the hottest keys are few, so their files can be gathered: one entry for each list
    files = routed.join(F.broadcast(hot.select("key")), "key").groupBy("key").agg(
        F.sort_array(F.collect_set("file")).alias("list_files"))
    return per_list.union(hot.join(files, "key").select(F.lit("hot_key"), "key", "matched", "missing", "list_files"))


def suggested_ids(keys: DataFrame, docs: DataFrame, key_col: str = "_id") -> DataFrame:
    """For each distinct key without a document, the document it was probably meant to name.

    A key is tidied (outer white space removed, A-F lower-cased) and compared with the beginning of
    every id. ``candidates`` counts the documents that fit; ``suggested_oid`` is the id if just one does.

    No key is compared with all ids: the ids are cut to each length that a tidied key has, and equal
    beginnings are counted with their smallest id before they meet the keys. A short beginning that
    very many ids share is one row then. There are no more lengths than the longest id has characters.
    """
    ids = docs.select(id_text(docs).alias("oid"))
    listed = keys.where(q(key_col).isNotNull()).groupBy(q(key_col).alias("key_id")).agg(F.count("*").alias("times_listed"))
    missing = stage(listed.join(ids, same_id(docs, F.col("key_id"), "oid"), "left_anti").withColumn(
        "tidy", normalize_object_id("key_id")), "missing-keys")
    longest = ids.agg(F.max(F.length("oid"))).first()[0] or 0
    lengths = [row[0] for row in missing.select(F.length("tidy")).distinct().collect() if 0 < row[0] <= longest]
    starts = ids.select("oid", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length")).where(
        F.length("oid") >= F.col("length")).groupBy(F.expr("left(oid, length)").alias("tidy")).agg(
        F.count("*").alias("candidates"), F.min("oid").alias("first"))
    return missing.join(starts, "tidy", "left").select(
        "key_id", "times_listed", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("first")).alias("suggested_oid"))
