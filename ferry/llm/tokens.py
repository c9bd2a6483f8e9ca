"""Token counts through a digest cache.

Counts are stored under the digest of a text and the digest of the tokenizer file. A run joins
its texts to the stored counts, encodes each missing distinct text once, and appends the new
counts. A changed tokenizer file changes its digest, so old counts are never mixed in.

The only normalisation before digesting is null to empty text, because any other could change
the count. Repeated texts are encoded once and counted for every row.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import documents
from ferry.session import scratch_path

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"

#: Byte-level tokenizers never merge across a lone space between two visible characters: the
#: space opens the next piece. Texts are cut there, and each distinct piece is encoded once.
PIECE_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: How much text the remembered pieces may hold; texts without spaces are single, long pieces.
MOST_CHARACTERS = 4_000_000


def cut_is_safe(tokenizer) -> bool:
    """Whether pieces can be counted on their own: plain byte-level splitting, no normaliser."""
    import json

    spec = json.loads(tokenizer.to_str())
    pre = spec.get("pre_tokenizer") or {}
    return spec.get("normalizer") is None and pre.get("type") == "ByteLevel" \
        and not pre.get("add_prefix_space") and pre.get("use_regex", True) \
        and not any(t.get("lstrip") or t.get("rstrip") or " " in t["content"] for t in spec["added_tokens"])


def piece_counter(tokenizer):
    """A function from a list of texts to their token counts, remembering pieces it has seen."""
    known: dict[str, int] = {}
    held = 0

    def learn(pieces: set[str]) -> None:
        new = list(pieces)
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            for piece, coded in zip(part, tokenizer.encode_batch(part, add_special_tokens=False)):
                known[piece] = len(coded)

    def count(text: str) -> int:
        nonlocal held
        first, *rest = PIECE_BREAK.split(text)
        pieces = [first, *[" " + piece for piece in rest]]
        if missing := set(pieces).difference(known):
            if held > MOST_CHARACTERS:
                known.clear()
                held, missing = 0, set(pieces)
            held += sum(map(len, missing))
            learn(missing)
        return sum(map(known.__getitem__, pieces))

    return count


def encode_counts(spec: str):
    """A function for ``mapInArrow`` that replaces texts by their token counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if cut_is_safe(tokenizer):
            count = piece_counter(tokenizer)
        else:
            def count(text: str) -> int:
                return len(tokenizer.encode(text, add_special_tokens=False))
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])

    return run


def stored_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """The cache, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Add ``n_tokens`` to every row, encoding only texts that the cache lacks.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the caller's machine; its content is sent
    to the executors. ``cache_path`` is a shared folder that grows with each run.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    version = hashlib.sha256(spec.encode()).hexdigest()
    body = F.coalesce(F.col("text"), F.lit(""))
    digested = docs.drop("n_tokens").withColumn("__content", F.sha2(body, 256))
    known = stored_counts(spark, cache_path).where(F.col("tokenizer") == version)
    missing = digested.select(F.col("__content").alias("content"), body.alias("body")).join(
        known, "content", "left_anti").dropDuplicates(["content"])
    missing.mapInArrow(encode_counts(spec), "content string, n_tokens long").select(
        "content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    # two runs may have stored the same text at once
    counts = stored_counts(spark, cache_path).where(F.col("tokenizer") == version).groupBy(
        F.col("content").alias("__content")).agg(F.max("n_tokens").alias("n_tokens"))
    return digested.join(counts, "__content").drop("__content")


def token_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    Without a ``cache_path`` the run starts an empty cache in the checkpoint folder.
    """
    docs = documents(spark, folder).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                           cache_path or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
