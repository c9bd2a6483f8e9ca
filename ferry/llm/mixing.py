"""Mix sources to target weights by repeating or thinning whole documents.

Sizes are summed per source. Each source then gets a target share of a word budget, and its
documents are repeated ``target / size`` times: the whole part always, the fraction as one
more copy with that probability, decided by a seeded hash of the row. The same input and seed
therefore give the same mix, however the rows are spread over tasks.

A null source is a source of its own. Null and empty texts have size 0; a source without any
words has target 0 and takes no copies. Equal rows share one decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import count_words, documents
from ferry.session import stage

#: Weights that sources take in turn, ordered by code point with the null source last.
WEIGHT_CYCLE = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple, budget: float, most: float) -> DataFrame:
    """One row per source: its size and its target.

    A target may not exceed ``most`` times the source's size. Sources are ordered by how soon
    they reach that cap; the level that the others share follows from running sums. The
    windows run over the sources, one row each, never over documents.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").isNull(), "source")) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.withColumn("weight", F.get(cycle, F.col("rank") % len(weights))).withColumn(
        "cap", F.col("source_size") * most)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    levels = weighed.withColumns({
        "open_budget": F.sum("source_size").over(everything) * budget
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "open_weight": F.sum("weight").over(everything)
        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    }).withColumn("level", F.col("open_budget") / F.col("open_weight"))
    # the first source below its cap sets the level for all that follow
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                              F.struct(F.col("cap") / F.col("weight"), "rank", "level")))
    return levels.withColumn("shared", open_level.over(everything)["level"]).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def seeded_unit(seed: int, *columns: Column) -> Column:
    """A hash of the columns spread evenly over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def plan_mix(docs: DataFrame, weights: tuple = WEIGHT_CYCLE, budget: float = 1.5, most: float = 2.0,
             seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``budget`` is the mix's size as a multiple of the corpus; ``most`` bounds the repetition.
    """
    own = ("size", "source_size", "target", "copies")
    sized = docs.drop(*own).withColumn("size", count_words(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # written first, so that Spark knows its size: a small table is broadcast and no text is shuffled
    targets = stage(source_targets(sizes, weights, budget, most), "source-targets").withColumnRenamed("source", "__source")
    rate = F.col("target") / F.col("source_size")
    chance = seeded_unit(seed, F.col("doc_id"), F.col("text"))
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source").withColumn(
        "copies", F.coalesce(F.when(F.col("source_size") > 0, copies), F.lit(0)).cast("long"))


def emit_mix(planned: DataFrame) -> DataFrame:
    """Each document as often as planned, with ``copy`` counting from 0."""
    return planned.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    return plan_mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
