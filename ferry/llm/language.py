"""Language identification by compression.

Each language gets a zstandard raw-content dictionary made of its own sample texts. A text is
cut into blocks, every block is compressed with every dictionary, and the language whose
dictionary gives the fewest bytes wins. Narrow wins can be rejected as undetermined.

Null texts and texts without a letter are undetermined (``und``, score 0). Ties go to the
language that comes first by name. An existing ``lang_pred`` or ``score`` column is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import bucket_of, documents
from ferry.session import stage

UNDETERMINED = "und"
BLOCK = 2_000


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as ½ and Ⅷ are none."""
    return any(map(str.isalpha, text))


def sample_texts(docs: DataFrame, per_language: int, most_chars: int) -> dict[str, str]:
    """Sample text of each language: at most ``per_language`` different texts, chosen by hash.

    Each gives one stretch of up to ``most_chars`` characters, from a place that its hash chooses.
    Only hashes are grouped and ranked, so neither copies nor a language holding most documents
    cost more than the others.
    """
    hashed = docs.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("place"))
    by_hash = Window.partitionBy("lang").orderBy("place")
    chosen = stage(hashed.select("lang", "place").distinct().withColumn("rank", F.row_number().over(by_hash)).where(
        F.col("rank") <= per_language).select("lang", "place"), "sample-hashes")
    start = F.pmod("place", F.greatest(F.length("text") - most_chars, F.lit(0)) + 1) + 1
    rows = hashed.join(chosen, ["lang", "place"]).select(
        "lang", "place", F.substring("text", start.cast("int"), F.lit(most_chars)).alias("text")).groupBy("lang", "place").agg(
        F.min("text").alias("text"))
    found: dict[str, list[str]] = {}
    for lang, text in rows.select("lang", "text").collect():
        found.setdefault(lang, []).append(text)
    return {lang: "\n".join(sorted(texts)) for lang, texts in sorted(found.items())}


def compressed_sizes(samples: dict[str, str], level: int):
    """A function from a text to its compressed size under each language's dictionary."""
    import zstandard

    compressors = []
    for text in samples.values():
        words = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))

    def sizes(text: str) -> list[int]:
        body = text.lower().encode()
        blocks = [body[at:at + BLOCK] for at in range(0, len(body), BLOCK)]
        return [sum(len(c.compress(block)) for block in blocks) for c in compressors]

    return sizes


def choose_language(samples: dict[str, str], level: int, least_margin: float):
    """A function for ``mapInArrow`` that adds the winning language and its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes = list(samples), compressed_sizes(samples, level)

        def choose(text: str | None) -> tuple[str, float]:
            if not names or text is None or not has_letter(text):
                return UNDETERMINED, 0.0
            found = sizes(text)
            best = min(range(len(found)), key=found.__getitem__)
            second = min((s for i, s in enumerate(found) if i != best), default=2 * found[best])
            if second - found[best] < least_margin * found[best]:
                return UNDETERMINED, 0.0
            return names[best], 1 / (1 + math.exp(-(second - found[best]) / 4))

        for batch in batches:
            chosen = [choose(text.as_py()) for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in kept], pa.array([c[0] for c in chosen], pa.string()),
                 pa.array([c[1] for c in chosen], pa.float64())], [*kept, "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, samples: dict[str, str], keys: list[str], level: int = 6,
                      least_margin: float = 0.0) -> DataFrame:
    """The ``keys`` columns with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    ``least_margin`` rejects a win by less than that share of the winner's size.
    """
    keyed = docs.select(*keys, "text")
    schema = keyed.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return keyed.mapInArrow(choose_language(samples, level, least_margin), schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder).withColumn(
        "held_out", F.coalesce(bucket_of(F.col("doc_id"), 4) == 2, F.lit(False)))
    samples = sample_texts(docs.where("not held_out"), per_language=150, most_chars=800)
    return identify_language(docs, samples, ["doc_id", "held_out"])
