"""Token counts over text lines.

Tokens are split at every single space (``space_tokens``) unless a folding
tokenizer is asked for. Every count is an ``explode`` followed by one hash
aggregation; Spark combines map-side, so the empty token and very common words
reach the shuffle as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.text import folded_words, space_count, space_tokens


def tokens(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
           folded: bool = False) -> DataFrame:
    """One row per token (column ``word``), with the ``keep`` columns of its line."""
    split = folded_words(value_col) if folded else space_tokens(value_col)
    return lines.select(*(keep or []), F.explode(split).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value", folded: bool = False) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return tokens(lines, value_col, folded=folded).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_file(lines: DataFrame, file_col: str = "file_name", value_col: str = "value") -> DataFrame:
    """Occurrences of each token separately per file."""
    return (tokens(lines, value_col, keep=[file_col])
            .groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count")))


def word_file_counts(lines: DataFrame, file_col: str = "file_name", value_col: str = "value") -> DataFrame:
    """For each non-empty token, the number of files that contain it.

    Deduplicating (token, file) pairs first keeps the second aggregation small.
    """
    pairs = (tokens(lines, value_col, keep=[file_col]).where(F.col("word") != "")
             .select("word", file_col).distinct())
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def top_words(lines: DataFrame, n: int = 20, value_col: str = "value") -> DataFrame:
    """The ``n`` most frequent non-empty tokens; ties by word in code point order.

    The top-n is taken with a distributed take-ordered; ranks are numbered on the
    ``n`` surviving rows only.
    """
    counts = word_count(lines, value_col).where(F.col("word") != "")
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def line_stats_per_file(lines: DataFrame, file_col: str = "file_name", value_col: str = "value") -> DataFrame:
    """Per file: lines, blank lines (only spaces and tabs, or empty), tokens, characters
    in code points and the longest line. Computed per line, then one aggregation."""
    v = F.col(value_col)
    chars = F.char_length(v)
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(v.rlike("^[ \\t]*\\z"), 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.sum(space_count(v) + 1).cast("bigint").alias("tokens"),
        F.sum(chars).cast("bigint").alias("chars"),
        F.max(chars).cast("int").alias("max_line_chars"),
    )


def approx_distinct_words(lines: DataFrame, value_col: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative error ``rsd``)."""
    return (tokens(lines, value_col)
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def typical_words(lines: DataFrame, n: int = 10, file_col: str = "file_name", value_col: str = "value") -> DataFrame:
    """The ``n`` words that set each file apart: frequent in it and rare among the files.

    A word's ``score`` is its count in the file times the logarithm of all files over the files that
    hold it, so words of every file are left out. Scores that differ by rounding only tie; ties go to
    the smaller word. Files are counted first, as one number. Spark keeps the ``n`` best of each task
    before the shuffle by file, so a file with very many words costs one task no more than others.
    """
    files = lines.select(file_col).distinct().count()
    counts = tokens(lines, value_col, keep=[file_col], folded=True).groupBy(file_col, "word").agg(F.count("*").alias("count"))
    scored = counts.withColumn("__files", F.count("*").over(Window.partitionBy("word"))).where(F.col("__files") < files).withColumn(
        "score", F.col("count") * F.log(F.lit(float(files)) / F.col("__files")))
    # equal up to rounding: logarithms that agree in ten decimals
    order = Window.partitionBy(file_col).orderBy(F.round(F.log("score"), 10).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        file_col, "rank", "word", "count", "score")
