"""Settle contradictions among feed files by how far the files confirm each other."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.common import VEHICLE_FIELDS, q
from ferry.session import stage

#: Supports closer than this are a tie.
TIE = 1e-9
ITEM = ["id", "field"]


def feed_claims(rows: DataFrame, file_col: str = "source_file", id_col: str = "_id") -> DataFrame:
    """What each file says: the distinct ``file``, ``id``, ``field`` and ``value``. Nulls say nothing."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), q(name).cast("string").alias("value")) for name in VEHICLE_FIELDS])
    hex_lower = F.translate(q(id_col), ascii_uppercase[:6], ascii_uppercase[:6].lower())
    return rows.select(q(file_col).alias("file"), hex_lower.alias("id"), F.inline(fields)).where(
        "id is not null and value is not null").distinct()


def value_supports(claims: DataFrame, trust: DataFrame) -> DataFrame:
    """Each value of an item with the trust of the ``files`` that claim it, as a share of all trust in the item."""
    # one exchange by item serves the aggregation and the window
    weighed = claims.join(trust, "file").repartition(*ITEM).groupBy(*ITEM, "value").agg(
        F.sum("trust").alias("weight"), F.collect_list("file").alias("files"))
    item = Window.partitionBy(*ITEM)
    return weighed.select(*ITEM, "value", "files", (F.col("weight") / F.sum("weight").over(item)).alias("support"),
                          F.count("*").over(item).alias("values"))


def settle_claims(claims: DataFrame, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """The value to believe for each item with several values, and the final ``trust`` of each file.

    Every file starts with trust 1. In each round a file's trust becomes the mean support of its claims on
    items that other files claim too; a file without such claims keeps trust 1. Of values whose support
    ties, the smallest by code point wins. An item is one field of one id; its claims are at most one
    for each file and value. The table of trusts is written in every round, so a lost executor costs one.
    """
    claims = stage(claims, "feed-claims")
    files = claims.select("file").distinct()
    # an item that one file claims tells nothing about that file
    several = claims.groupBy(*ITEM).agg(F.min("file").alias("least"), F.max("file").alias("most"))
    shared = stage(claims.join(several.where("least != most").select(*ITEM), ITEM), "shared-claims")
    trust = stage(files.withColumn("trust", F.lit(1.0)), "file-trust")
    for _ in range(rounds):
        means = value_supports(shared, trust).select(F.explode("files").alias("file"), "support").groupBy("file").agg(
            F.avg("support").alias("trust"))
        trust = stage(files.join(means, "file", "left").select("file", F.coalesce("trust", F.lit(1.0)).alias("trust")), "file-trust")
    disputed = value_supports(claims, trust).where("values > 1")
    best = disputed.withColumn("most", F.max("support").over(Window.partitionBy(*ITEM)))
    settled = best.where(F.col("support") > F.col("most") - TIE).groupBy(*ITEM).agg(
        F.min(F.struct("value", "support")).alias("won"), (F.max("values") - 1).alias("rivals"))
    return settled.select(*ITEM, "won.value", "won.support", "rivals"), trust
