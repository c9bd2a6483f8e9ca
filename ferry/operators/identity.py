"""Vehicle ids linked through shared licence plates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.components import connected_components
from ferry.session import stage


def connected_ids(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Groups of ids linked by shared plates, directly or through other ids.

    ``ids`` has column ``id`` (all ids, linked or not); ``edges`` has ``id`` and ``plate``.
    Returns ``id``, ``group_id`` (smallest id of its group) and ``group_size``. Every id of a
    plate is linked to the plate's smallest id, so a widely shared plate adds one link per id.
    """
    shared = edges.where(F.col("plate").isNotNull()).select("id", "plate").distinct()
    smallest = shared.groupBy("plate").agg(F.min("id").alias("smallest"))
    groups = connected_components(shared.join(smallest, "plate").select("id", "smallest"))
    labels = stage(ids.select("id").distinct().join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")), "id-groups")
    return labels.join(labels.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "id", "group_id", "group_size")
