"""Connected groups of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id`` and ``component``.

    ``links`` has two columns of one type, in either order and with repeats. Each round first
    hangs the larger neighbours of every id on its smallest neighbour, then does the same for the
    smaller ones. Long chains collapse in few rounds, and an id with very many links never has
    them gathered in one row. Null ids are ignored; ids linked with nothing are not listed.
    """
    a, b = links.columns
    edges = stage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(roots, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.union(roots).distinct(), "component-links")
