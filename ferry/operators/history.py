"""What a message topic has made of each record over time, and what a consumer has made of it.

A hot key may be in a large share of all messages. So nothing here sorts all messages of a key in one
task: newest messages come from a ``max`` over a struct, and neighbours in time are found inside blocks
of time first and then, through one row for each block, over their edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.common import VEHICLE_FIELDS
from ferry.session import stage

#: The block of documents that stood before the first message.
BEFORE_ALL = -(1 << 62)
PLACE = ["topic", "partition", "offset"]


def record_state() -> Column:
    """The record that a message leaves: its fields, or null after a deletion."""
    return F.when(F.col("status") == "ok", F.struct(*VEHICLE_FIELDS))


def with_neighbour(rows: DataFrame, value: str, name: str, following: bool = False) -> DataFrame:
    """Add the ``value`` of each row's neighbour in time among the rows of its ``oid``, in a struct.

    The neighbour is the row before, or the one after if ``following``; the struct is null if there
    is none. An ``oid`` has one row for each ``timestamp``; null comes first. ``rows`` is read twice.
    """
    edge, step = (F.min, F.lead) if following else (F.max, F.lag)
    ends = rows.groupBy("oid", "block").agg(edge(F.struct(F.col("timestamp").alias("__at"), value)).alias("end"))
    over_edges = ends.select("oid", "block", step(F.struct(F.col(f"end.{value}").alias(value))).over(
        Window.partitionBy("oid").orderBy("block")).alias("__outside"))
    inside = step(F.struct(value)).over(Window.partitionBy("oid", "block").orderBy("timestamp"))
    return rows.withColumn("__inside", inside).join(over_edges, ["oid", "block"]).withColumn(
        name, F.coalesce("__inside", "__outside")).drop("__inside", "__outside")


def record_versions(candidates: DataFrame, docs_flat: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Every version of each record with the span of time in which it held.

    ``docs_flat`` is the collection before all messages; ``candidates`` are parsed messages that may
    change it. Of a key's messages of one moment only the last counts, by partition, offset and topic.
    A message that changes nothing starts no version. ``valid_from`` is null for what stood at the
    start, ``valid_to`` for what still holds.
    """
    last = candidates.withColumn("state", record_state()).groupBy("key_text", "timestamp").agg(
        F.max(F.struct("partition", "offset", "topic", "state")).alias("last"))
    moments = docs_flat.select("oid", F.lit(None).cast("timestamp").alias("timestamp"), F.struct(*VEHICLE_FIELDS).alias("state")).union(
        last.select("key_text", "timestamp", "last.state")).withColumn(
        "block", F.coalesce(F.floor(F.unix_micros("timestamp") / (block_seconds * 1_000_000)), F.lit(BEFORE_ALL)))
    seen = with_neighbour(stage(moments, "record-moments"), "state", "before")
    changes = stage(seen.where(~F.col("state").eqNullSafe(F.col("before.state"))).drop("before"), "record-changes")
    return with_neighbour(changes, "timestamp", "next", following=True).where("state is not null").select(
        "oid", "state.*", F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"))


def stale_copies(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """The keys whose record in a consumer's copy differs from what the topic says.

    The consumer started empty and applied each candidate when it read it, as ``log`` tells. So its copy
    holds what it read last, while the newest message of the key is due. ``cause`` is 'skipped' if the
    due message was never read, else 'order'. A message read several times counts where it was read last.
    """
    read = log.groupBy("topic", F.col("partition").cast("long").alias("partition"), "offset").agg(F.max("read_at").alias("read_at"))
    rank = ["timestamp", "partition", "offset", "topic"]
    sent = candidates.select("key_text", "timestamp", "topic", F.col("partition").cast("long"), "offset", record_state().alias("state"))
    newest = sent.join(read, PLACE, "left").groupBy("key_text").agg(
        F.max(F.struct(*rank, "state", "read_at")).alias("due"),
        F.max(F.when(F.col("read_at").isNotNull(), F.struct("read_at", *rank, "state"))).alias("held"))
    return newest.where(~F.col("due.state").eqNullSafe(F.col("held.state"))).select(
        "key_text", F.when(F.col("due.read_at").isNull(), "skipped").otherwise("order").alias("cause"),
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("held", "due") for name in PLACE])
