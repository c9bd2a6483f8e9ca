"""Quality rules: one projection of length, symbol, stop-word and line statistics.

The thresholds are a table of (statistic, least, most). They are compiled into a single
Boolean column, so a corpus is filtered in the scan, without a shuffle or Python.

Null texts count as empty; empty texts fail the least number of words. Rows are judged one
by one, so repeated rows get equal verdicts. Input columns named like a statistic are
replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import SPACE_CHARS, documents, gram_hashes, split_words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was",
              "on", "are", "by", "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
              "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "el", "los",
              "y", "en", "por", "con", "para", "se", "del"]

#: What may stand before or after a word without changing it.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’¿¡…–—"

#: Shorter texts may well be clean and have no stop word.
STOP_LEAST_WORDS = 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_kinds"]

#: statistic, least value, most value; None leaves a side open. Ratios are per word or line.
THRESHOLDS = [
    ("n_words", 10, None),
    ("repeat_ratio", None, 0.20),
    ("word_length", 1.5, 15.0),
    ("symbol_ratio", None, 0.30),
    ("stop_ratio", 0.005, None),
    ("dup_line_ratio", None, 0.60),
]


def repeated_words(hashes: Column, length: int = 5) -> Column:
    """How many words lie in a window of ``length`` words that occurs twice or more.

    Most texts repeat nothing, which a distinct count shows. Only the others sort their
    windows to find the repeated ones.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # neighbours with equal hashes, each giving both of its positions
    pairs = F.zip_with(
        F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))),
        F.slice(ordered, 1, F.greatest(F.size(ordered) - 1, F.lit(0))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (length - 1))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        F.size(F.array_distinct(covered))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, stop-word, line and repetition counts of each whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != "")
    counted = docs.withColumns({
        "__words": split_words(F.col(text)),
        "__lines": lines,
        "word_chars": F.length(F.translate(body, SPACE_CHARS, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
    }).withColumn("__grams", gram_hashes(F.col("__words"), 5))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    plain = F.transform("__words", lambda word: F.lower(F.btrim(word, F.lit(MARKS))))
    counts = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        "word_chars", "n_symbols",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("__grams")).alias("n_repeat_words"),
        F.size(F.array_intersect(plain, stop)).cast("long").alias("n_stop_kinds"))
    # Generated columns keep a later filter from being pushed into the expressions above, where
    # each use of a count would split the text again.
    own = [F.col(f"`{c}`") for c in docs.columns if c not in STATISTICS]
    return counted.select(*own, F.inline(F.array(counts)))


def ratios() -> dict[str, Column]:
    """The statistics that thresholds may name, as expressions over the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeat_ratio": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        # kinds grow slowly with the text, so long texts are measured against 200 words
        "stop_ratio": F.when(words < STOP_LEAST_WORDS, F.lit(1.0)).otherwise(
            F.col("n_stop_kinds") / F.least(words, F.lit(200))),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def compile_rules(thresholds: list[tuple]) -> Column:
    """One Boolean column that is true where every statistic lies within its bounds."""
    verdict, known = F.lit(True), ratios()
    for name, least, most in thresholds:
        if least is not None:
            verdict = verdict & (known[name] >= least)
        if most is not None:
            verdict = verdict & (known[name] <= most)
    return verdict


def judge_quality(docs: DataFrame, text: str = "text", thresholds: list[tuple] | None = None) -> DataFrame:
    """Add the statistics, ``base_failed`` (too short or too repetitive) and ``kept``."""
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return text_statistics(docs, text).withColumns({
        "base_failed": base_failed,
        "kept": ~base_failed & compile_rules(THRESHOLDS if thresholds is None else thresholds),
    })


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
