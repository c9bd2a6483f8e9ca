"""Find benchmark passages in a corpus by winnowing.

Texts are lower-cased and cut into words. Of every window of 13 words, the smallest hash of its
five-word runs is kept as a fingerprint. Two texts that share 13 words in a row keep the same one,
so joining fingerprints finds every document with a shared span. Hits are then extended: each
window of such a document is compared with the benchmark's, which gives the exact spans.

Benchmark items of fewer than 13 words are windows of their own length. For those lengths, every
run of a document is a fingerprint. Null and empty texts have no words and no hits, equal texts
get equal results, and an item listed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import ascii_lower, documents, gram_hashes, split_words
from ferry.session import stage

#: ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 5


def item_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def fingerprints(words: Column, grams: Column, short: list[int]) -> Column:
    """The winnowed hashes of a text, and all runs of the short items' lengths."""
    span = WINDOW - GRAM + 1
    winnowed = F.when(F.size(grams) >= span, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grams) - span + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(grams, i, span)))).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.concat(winnowed, *[gram_hashes(words, n) for n in short]))


def windows(words: Column, lengths: list[int]) -> Column:
    """Every run of the given lengths: its hash, its first word's place and its length."""

    def runs(length: int) -> Column:
        return F.transform(gram_hashes(words, length), lambda h, i: F.struct(
            h.alias("hash"), i.alias("at"), F.lit(length).alias("length")))

    return F.concat(*[runs(n) for n in lengths])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside shared windows) and ``items`` to every row.

    ``items`` lists the ids of the items with shared windows, sorted as text.
    """
    items = stage(benchmark.select(F.col("item_id").cast("string").alias("item"), item_words(F.col("text")).alias("words"))
                  .where("size(words) > 0"), "benchmark-words")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    own_length = [F.when(F.size("words") == n, windows(F.col("words"), [n])) for n in short]
    marked = items.select("item", F.explode(F.coalesce(*own_length, windows(F.col("words"), [WINDOW]))).alias("w")).select(
        "item", "w.hash", "w.length").distinct()
    keys = items.where(F.size("words") >= WINDOW).select(F.explode(fingerprints(
        F.col("words"), gram_hashes(F.col("words"), GRAM), [])).alias("hash")).union(
        marked.where(F.col("length") < WINDOW).select("hash")).distinct()

    worded = docs.drop("n_words", "n_hit", "items").withColumns(
        {"__text": F.xxhash64("text"), "__words": item_words(F.col("text"))})
    prints = worded.select("__text", "__words", gram_hashes(F.col("__words"), GRAM).alias("grams")).select(
        "__text", F.explode(fingerprints(F.col("__words"), F.col("grams"), short)).alias("hash"))
    suspects = stage(prints.join(keys, "hash", "left_semi").select("__text").distinct(), "suspect-texts")

    hits = worded.join(suspects, "__text", "left_semi").select(
        "__text", F.explode(windows(F.col("__words"), [*short, WINDOW])).alias("w")).select(
        "__text", "w.hash", "w.at", "w.length").join(marked, ["hash", "length"]).groupBy("__text").agg(
        F.collect_set(F.struct("at", "length")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    found = stage(hits.select("__text", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"), "shared-spans")
    return worded.withColumn("n_words", F.size("__words").cast("long")).drop("__words").join(
        found, "__text", "left").drop("__text").withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
            "items": F.coalesce("items", F.array().cast("array<string>"))})


def is_contaminated() -> Column:
    """At least one shared window, covering 5 % of the words or more."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in the benchmark, and a digest of the items found."""
    found = find_contamination(documents(spark, folder).select("doc_id", "text"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
