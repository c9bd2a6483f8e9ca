"""Shuffle a corpus into shards of equal length with a two-pass external shuffle.

The first pass scatters whole records over buckets that fit in memory, by a seeded hash of the
record. The second pass shuffles each bucket with Fisher-Yates and writes it. Buckets in a row
form one global random order; each shard is an equal stretch of it, so counts differ by one at
most and no further shuffle is needed.

All input columns are kept, except those named like the added ones. Null keys and texts are
values like any other. Rows equal in every column fall into one bucket, which is then shuffled
and written in several memory-sized parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ferry.llm.text import documents
from ferry.session import scratch_path, stage

BUCKET_BYTES = 24 << 20


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus 16 for the record's frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffle_bucket(seed: int, most_bytes: int):
    """A function for ``mapInArrow`` that shuffles the one bucket its task holds."""

    def shuffled(rows: list[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        bucket = table.column("bucket")[0].as_py()
        order = np.arange(table.num_rows)
        np.random.default_rng([seed, bucket, part]).shuffle(order)
        slots = pa.array(np.arange(table.num_rows, dtype=np.int64))
        table = table.take(pa.array(order)).append_column("slot", slots).append_column(
            "part", pa.array(np.full(table.num_rows, part, dtype=np.int32)))
        yield from table.to_batches(max_chunksize=2_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, part = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= 4 * most_bytes:
                yield from shuffled(held, part)
                held, size, part = [], 0, part + 1
        if held:
            yield from shuffled(held, part)

    return run


def shard_corpus(docs: DataFrame, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The records with their ``shard`` (from 0) and their ``slot`` in it, gapless from 0.

    The shuffled buckets are written below the shared checkpoint folder; the result reads them.
    """
    spark = docs.sparkSession
    records = docs.drop("bucket", "part", "slot", "shard")
    total = records.agg(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    # maps have no hash
    hashed = [F.col(f"`{f.name}`") for f in records.schema if "map<" not in f.dataType.simpleString()]
    scattered = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), *hashed),
                         F.lit(buckets)).cast("int")).repartitionById(buckets, F.col("bucket"))
    schema = StructType([*scattered.schema, StructField("slot", LongType()), StructField("part", IntegerType())])
    path = scratch_path(spark, "shuffled-buckets")
    scattered.mapInArrow(shuffle_bucket(seed, bucket_bytes), schema).write.parquet(path)
    written = spark.read.schema(schema).parquet(path)

    # one row per bucket part: where it starts in the global order; written first, so that Spark
    # knows its size and need not shuffle the texts again to join it
    parts = written.groupBy("bucket", "part").agg(F.count("*").alias("rows"))
    starts = stage(parts.select(
        "bucket", "part", (F.sum("rows").over(Window.orderBy("bucket", "part")) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy()).alias("total")), "bucket-starts")
    position, each, longer = F.col("start") + F.col("slot"), F.expr(f"total div {shards}"), F.col("total") % shards
    # the first `longer` shards hold one record more
    head = longer * (each + 1)
    placed = written.join(starts, ["bucket", "part"]).withColumns({
        "__at": position, "__each": each, "__longer": longer, "__head": head})
    shard = F.when(F.col("__at") < F.col("__head"), F.expr("__at div (__each + 1)")).otherwise(
        F.col("__longer") + F.expr("(__at - __head) div greatest(__each, 1)"))
    slot = F.when(F.col("__at") < F.col("__head"), F.col("__at") % (F.col("__each") + 1)).otherwise(
        (F.col("__at") - F.col("__head")) % F.greatest(F.col("__each"), F.lit(1)))
    return placed.select(*[F.col(f"`{c}`") for c in records.columns], shard.cast("int").alias("shard"),
                         slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard; fails if the folder exists."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies among 40 shards of equal length, with its checksum."""
    return shard_corpus(documents(spark, folder), 40).select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
