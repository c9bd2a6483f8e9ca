"""Rank a corpus for each text of a query set by shared terms, reading sorted lists without random access.

For every term of a query there is a list of the documents that hold it, ordered by how much it adds
to their score. The lists are read in step, from the top. What has been read gives each document a
lowest possible score; the next unread entry of each list bounds what it can still gain. Documents
that can't reach the best ``k`` any more are dropped, and reading goes on until those that are left
have their final scores, so that ranks and ties are exact.

The corpus is read in segments: every task makes and reads the lists of its own documents and
returns its best ``k`` for each query, which are then ranked together. What one segment has found
raises the limit for the next. Queries are taken in blocks of a few megabytes, so neither the terms
sent to the tasks nor the counts that come back grow with the corpus.

Null and empty texts have no terms, are never found, and find nothing as queries. Equal scores are
ordered by document id, null last. Equal rows of the corpus are found each; a query row that is
repeated exactly counts once. Only the id and text columns are read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ferry.llm.text import documents
from ferry.session import stage

#: UTF-8 bytes: letters, digits and all non-ASCII characters stay, A-Z become a-z, the rest separates terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
QUERY_BLOCK_BYTES = 4 << 20
SEGMENT_ENTRIES = 2_000_000
FIRST_READ = 256


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame) -> Iterator[list]:
    """The query rows in blocks of at most ``QUERY_BLOCK_BYTES``, or of one longer text."""
    block, size = [], 0
    for row in queries.distinct().toLocalIterator():
        length = len(row.text or "")
        if block and size + length > QUERY_BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def count_terms(numbers: dict[bytes, int]):
    """A function for ``mapInArrow``: each document's length in terms, and its counts of the numbered ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                known = Counter(filter(None, map(numbers.get, words)))
                lengths.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "length", "terms", "counts"])

    return run


class Lists:
    """The entries of one segment: for each term its documents, those that gain most from it first."""

    def __init__(self, table: pa.Table, documents: int, terms: int):
        # documents are numbered in the order of their ids, so that ties fall to the lower number
        order = pc.sort_indices(table.column("id"), null_placement="at_end")
        table = table.take(order).combine_chunks()
        self.ids = table.column("id")
        self.size = table.num_rows
        lists = table.column("terms").combine_chunks()
        numbers = lists.flatten().to_numpy(zero_copy_only=False)
        counts = table.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        held = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        length = table.column("length").to_numpy()
        size_factor = 25 + 75 * length * documents // terms
        places = np.repeat(np.arange(self.size), held)
        gain = 1_000_000_000 * counts // (1000 * counts + 8 * size_factor[places])
        order = np.lexsort((-gain, numbers))
        self.places, self.gain, numbers = places[order], gain[order], numbers[order]
        self.found, starts = np.unique(numbers, return_index=True)
        self.spans = dict(zip(self.found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)])))

    def best(self, weights: dict[int, int], k: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores of at least ``limit``, and those scores."""
        lists = [(weight, *self.spans[term]) for term, weight in weights.items() if weight and term in self.spans]
        low = np.zeros(self.size, np.int64)
        seen = np.zeros((len(lists), self.size), bool)
        bounds = np.array([weight * self.gain[start] for weight, start, _ in lists], np.int64)
        read, step, left = 0, FIRST_READ, None
        while bounds.any():
            for number, (weight, start, end) in enumerate(lists):
                at, to = start + read, min(start + read + step, end)
                if at < to:
                    places, gain = self.places[at:to], self.gain[at:to]
                    if left is not None:
                        wanted = left[places]
                        places, gain = places[wanted], gain[wanted]
                    low[places] += weight * gain
                    seen[number, places] = True
                bounds[number] = weight * self.gain[to] if to < end else 0
            read, step = read + step, step * 4
            if self.size > k:
                limit = max(limit, int(np.partition(low, self.size - k)[self.size - k]))
            if bounds.sum() < limit:
                # a document that no list has shown yet can't get there: keep those that still can
                open_places = np.flatnonzero(low if left is None else left)
                high = low[open_places] + bounds @ ~seen[:, open_places]
                left = np.zeros(self.size, bool)
                left[open_places[high >= limit]] = True
                if (high[high >= limit] == low[open_places[high >= limit]]).all():
                    break
        places = np.flatnonzero(low >= max(limit, 1))
        places = places[np.lexsort((places, -low[places]))][:k]
        return places, low[places]


def rank_segments(queries: list[dict[int, int]], ids: pa.Array, first: int, k: int, documents: int, terms: int):
    """A function for ``mapInArrow`` that returns the best ``k`` documents of each segment for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.zeros(0, np.int64)] * len(queries)

        def rank(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lists = Lists(pa.Table.from_batches(held), documents, terms)
            for number, weights in enumerate(queries):
                limit = int(top[number][k - 1]) if len(top[number]) == k else 1
                places, scores = lists.best(weights, k, limit)
                if len(places):
                    top[number] = -np.sort(-np.concatenate([top[number], scores]))[:k]
                    same = pa.array(np.full(len(places), number))
                    yield pa.RecordBatch.from_arrays(
                        [pc.add(same, first), ids.take(same), lists.ids.take(pa.array(places)).combine_chunks(),
                         pa.array(scores)], ["query", "query_id", "id", "score"])

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += batch.num_rows + len(batch.column("terms").flatten())
            if entries > SEGMENT_ENTRIES:
                yield from rank(held)
                held, entries = [], 0
        if entries:
            yield from rank(held)

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id",
                   query_id: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: its id, ``rank`` from 1, the document's id, ``score``.

    A term weighs 1000 * ln((2N + 2) / (2df + 1)), rounded down, for ``df`` of ``N`` documents that
    hold it. It adds its weight times a share that grows with its count and falls with the
    document's length against the mean. Documents with a score of 0 aren't returned.
    """
    corpus = docs.select(F.col(f"`{doc_id}`").alias("id"), "text")
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), "text")
    id_type, query_type = corpus.schema["id"].dataType, asked.schema["id"].dataType
    schema = StructType([StructField("query", LongType()), StructField("query_id", query_type),
                         StructField("id", id_type), StructField("score", LongType())])
    numbers_type = ArrayType(IntegerType())
    counted_schema = StructType([StructField("id", id_type), StructField("length", LongType()),
                                 StructField("terms", numbers_type), StructField("counts", numbers_type)])
    found, first = docs.sparkSession.createDataFrame([], schema), 0
    for block in query_blocks(asked):
        wanted = [Counter(terms_of(row.text)) for row in block]
        numbers = {term: number for number, term in enumerate(sorted(set().union(*wanted)), 1)}
        counted = stage(corpus.mapInArrow(count_terms(numbers), counted_schema).where("length > 0"), "term-counts")
        total = counted.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {number: math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holders[number] + 1)))
                  for number in holders}
        weighted = [{numbers[term]: n * weight[numbers[term]] for term, n in query.items() if numbers[term] in weight}
                    for query in wanted]
        ids = asked.sparkSession.createDataFrame([(row.id,) for row in block], StructType([asked.schema["id"]])).toArrow()
        found = found.union(counted.mapInArrow(rank_segments(
            weighted, ids.column(0).combine_chunks(), first, k, total.documents, total.terms), schema))
        first += len(block)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
