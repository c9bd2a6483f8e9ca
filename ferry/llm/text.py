"""Column expressions that several text operators share; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; accented letters keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: Column, separators: str = SPACE_RUN) -> Column:
    """The words between runs of separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def count_words(text: Column) -> Column:
    """How many white-space separated words a text has, as a long (null: 0)."""
    return F.size(split_words(text)).cast("long")


def gram_hashes(words: Column, length: int) -> Column:
    """64-bit hashes of every run of ``length`` consecutive words, in text order."""
    last = F.size(words) - length
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])))


def bucket_of(column: Column, modulus: int) -> Column:
    """crc32 of a value written as text, modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(column.cast("string").cast("binary")) % modulus
