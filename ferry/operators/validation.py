"""Checks before loading: ObjectId form, readable years, and column type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.numbers import SIGNED_DIGITS, strict_int
from ferry.functions.objectid import is_object_id
from ferry.operators.common import q


def object_id_check(keys: DataFrame, key_col: str = "_id") -> DataFrame:
    """Adds ``valid`` and ``reason``: 'null', 'length' (not 24 code points) or 'not_hex'."""
    k = q(key_col)
    reason = (F.when(k.isNull(), "null")
              .when(F.char_length(k) != 24, "length")
              .when(~is_object_id(k), "not_hex"))
    return keys.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def feed_row_check(feed: DataFrame, id_col: str = "_id", year_col: str = "year") -> DataFrame:
    """Adds ``valid`` and ``reason``: 'bad_id' (null or not 24 hex digits, untrimmed), then
    'bad_year' (present but not a 32-bit integer after trimming spaces)."""
    i, y = q(id_col), q(year_col)
    reason = (F.when(i.isNull() | ~is_object_id(i), "bad_id")
              .when(y.isNotNull() & strict_int(y, trim_spaces=True).isNull(), "bad_year"))
    return feed.withColumn("valid", reason.isNull()).withColumn("reason", reason)


def cast_year(feed: DataFrame, year_col: str = "year") -> DataFrame:
    """``year`` as an int when its space-trimmed text is a 32-bit integer, else null."""
    return feed.withColumn(year_col, strict_int(q(year_col), trim_spaces=True))


# Decimal numbers accepted when inferring 'double': digits with an optional
# fraction and exponent, or a bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_types(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column with the narrowest type that holds all its non-null values:
    int, bigint, decimal(N,0), double, boolean, else string.

    The columns are unpivoted into (column, value) pairs in one scan and
    classified in one aggregation, so every value is looked at exactly once and
    nothing is sampled.
    """
    text = df.select(*[q(c).cast("string").alias(c) for c in cols])
    pairs = text.unpivot([], cols, "column", "v")
    v = F.col("v")
    is_integer = v.rlike(SIGNED_DIGITS)
    digits = F.char_length(F.regexp_replace(F.regexp_replace(v, "^[+-]", ""), "^0+(?=[0-9])", ""))
    present = v.isNotNull()

    def every(cond):
        return F.min(F.when(present, F.when(cond, 1).otherwise(0)))

    stats = pairs.groupBy("column").agg(
        F.count(v).alias("n"),
        every(is_integer & v.try_cast("int").isNotNull()).alias("int32"),
        every(is_integer & v.try_cast("bigint").isNotNull()).alias("int64"),
        every(is_integer & (digits <= 38)).alias("dec"),
        F.max(F.when(is_integer, digits)).alias("digits"),
        every(v.rlike(DECIMAL_NUMBER)).alias("dbl"),
        every(F.lower(v).isin("true", "false")).alias("bool"),
    )
    kind = (F.when(F.col("n") == 0, "string")
            .when(F.col("int32") == 1, "int")
            .when(F.col("int64") == 1, "bigint")
            .when(F.col("dec") == 1, F.format_string("decimal(%d,0)", F.col("digits")))
            .when(F.col("dbl") == 1, "double")
            .when(F.col("bool") == 1, "boolean")
            .otherwise("string"))
    return stats.select("column", kind.alias("type"))


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to inferred types (values that do not convert become null)."""
    return df.select(*[q(c).try_cast(types[c]).alias(c) if types.get(c, "string") != "string"
                       else q(c) for c in df.columns])
