"""Token reports over the lines of the text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import words
from ferry.plans.tables import text_lines
from ferry.sources.files import text_scan


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Token counts over text files read line by line (blank lines kept)."""
    return words.word_count(text_scan(spark, path))


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the stored lines of the text files."""
    return words.word_count(text_lines(spark, folder))


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts after splitting on white-space runs and lower-casing."""
    return words.word_count(text_lines(spark, folder), folded=True)


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The twenty most frequent non-empty tokens."""
    return words.top_words(text_lines(spark, folder), n)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per text file."""
    return words.word_count_per_file(text_lines(spark, folder))


def word_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each token, the number of files containing it."""
    return words.word_file_counts(text_lines(spark, folder))


def line_stats_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per text file: lines, blank lines, tokens, characters and longest line."""
    return words.line_stats_per_file(text_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the number of distinct tokens."""
    return words.approx_distinct_words(text_lines(spark, folder))


def typical_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each text file apart from the others, to see what it is about."""
    return words.typical_words(text_lines(spark, folder))


# Reference SQL (DuckDB, over the tables registered as views).
TOKEN_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word
"""

TOKEN_COUNTS_PER_FILE_SQL = """
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY ALL
"""

FILES_PER_TOKEN_SQL = """
SELECT word, count(DISTINCT file_name) AS files
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY word
"""

TOP_TWENTY_TOKENS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
ORDER BY rank LIMIT 20
"""

LINE_STATS_SQL = r"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(value, '[ \t]*')) AS blank_lines,
       sum(length(value) - length(replace(value, ' ', '')) + 1) AS tokens,
       sum(length(value)) AS chars, CAST(max(length(value)) AS INTEGER) AS max_line_chars
FROM text_lines GROUP BY file_name
"""

FOLDED_WORD_COUNTS_SQL = r"""
SELECT lower(word) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\x0B\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY 1
"""

TEN_TYPICAL_WORDS_SQL = r"""
WITH counts AS (
  SELECT file_name, lower(word) AS word, count(*) AS count
  FROM (SELECT file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\x0B\f]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY ALL),
scores AS (
  SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts)
  WHERE files < (SELECT count(DISTINCT file_name) FROM text_lines))
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(ln(score), 10) DESC, word) AS INTEGER) AS rank,
       word, count, score
FROM scores QUALIFY rank <= 10
"""
