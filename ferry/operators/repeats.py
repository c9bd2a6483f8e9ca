"""Rows that repeat, handled once: count equal rows, work on one of each, then give every row back.

A key list may name one id, or none at all, in a large share of its rows. Counting combines within
each task before the shuffle, so such a key costs a join one row however often it is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.common import q

COUNT = "__repeats"
CHUNK = 10_000


def count_repeats(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with how often each occurs, as ``__repeats``."""
    return df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(COUNT))


def give_back_repeats(df: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every row of ``df`` as often as its ``__repeats`` says; that column goes.

    A row first becomes one row per ``chunk`` copies. Those are dealt evenly over the tasks, so no
    task has to write all copies of a very frequent row.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [q(c) for c in df.columns if c != COUNT]
    starts = F.sequence(F.lit(0).cast("long"), F.col(COUNT) - 1, F.lit(chunk).cast("long"))
    chunks = df.select(*columns, COUNT, F.explode(starts).alias("__from")).repartition(tasks)
    copies = F.least(F.lit(chunk), F.col(COUNT) - F.col("__from")).cast("int")
    return chunks.select(*columns, F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy")).drop("__copy")
