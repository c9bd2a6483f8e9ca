"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept and returns what it keeps. ``run``
writes every stage's result below the shared checkpoint folder and reads it back for the next,
so a lost executor costs one stage at most.

A stage keeps all columns of ``documents``, whatever their names. The last one adds ``shard`` and
``slot``, which replace columns of these names. Null and empty texts fail the quality rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.decontamination import find_contamination, is_contaminated
from ferry.llm.mixing import emit_mix, plan_mix
from ferry.llm.near_duplicates import near_duplicate_groups
from ferry.llm.quality_rules import judge_quality
from ferry.llm.sharding import shard_corpus
from ferry.session import stage

SHARDS = 40
#: The columns that stages read.
READ = ("doc_id", "text", "source")


def with_other_columns_aside(apply: Callable) -> Callable:
    """Pass a stage only the columns that it reads, and all others as one struct.

    So no column of the caller's can clash with one that the stage adds on its way.
    """

    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [name for name in docs.columns if name not in READ]
        aside = [F.struct(*[F.col(f"`{name}`") for name in others]).alias("__others")] if others else []
        found = apply(spark, docs.select(*[name for name in READ if name in docs.columns], *aside), sf_dir)
        added = [name for name in found.columns if name not in (*READ, "__others")]
        return found.select(*[F.col(name) if name in READ else F.col("__others").getField(name).alias(name)
                              for name in docs.columns if name not in added], *added)

    return run_stage


@with_other_columns_aside
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


@with_other_columns_aside
def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Documents without words link with nothing and stay.
    """
    # a number tells rows apart that share doc_id and text; it is written, so that both readings agree
    numbered = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "pipeline-numbered")
    groups = stage(near_duplicate_groups(numbered, ["doc_id", "__row"]).where("component is not null"), "pipeline-groups")
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "__row")).alias("first"))
    dropped = groups.join(first, "component").where(F.col("first.__row") != F.col("__row")).select("__row")
    return numbered.join(dropped, "__row", "left_anti").select(docs.columns)


@with_other_columns_aside
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up 5 % or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).where(~is_contaminated()).select(docs.columns)


@with_other_columns_aside
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    return emit_mix(plan_mix(docs)).select(docs.columns)


@with_other_columns_aside
def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal length."""
    return shard_corpus(docs, SHARDS)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", remove_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
