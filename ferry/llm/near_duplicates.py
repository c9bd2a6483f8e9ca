"""Near-duplicate join on word shingles with PartEnum signatures.

Two texts link when their sets of five-word shingles overlap by at least 80 % of the union. Sets
of size ``s`` that link differ in at most ``s / 4`` shingles. The shingle domain is therefore cut
into more parts than that, by hash, and each part's content is one signature: two linked sets
must agree on a part that differs nowhere. Sets are banded by size so that both use the same parts.

A set emits only its ``s / 4 + 1`` rarest signatures in one global order, which is enough to hold
the first one that two linked sets share. Passages common to many texts come last in that order,
so they bring few unrelated texts together. Where hashing leaves a set with too few filled parts,
it emits its single shingles as well, so no link is lost.

Candidates are compared on their whole sets. Texts that share a signature are first compared with
one of them. Those still in different groups are then compared with each other, in tiles of a
bounded number of texts and by short marks of their sets; only pairs that the marks don't tell
apart become rows.

Null texts and texts without words have an empty set and link with nothing. Repeated rows and equal
texts are one node. Nodes are 64-bit hashes of the lower-cased text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ferry.llm.text import ascii_lower, documents
from ferry.operators.components import connected_components
from ferry.session import stage

SHINGLE = 5
SLOTS = 1 << 16
#: Signatures that a task packs at once.
PACKED = 1 << 20
#: Signatures compared in one task; the number of tasks grows with the corpus.
PER_TASK = 1 << 22
#: Texts of one group that a task compares with each other at once.
TILE = 2_000
_RANDOM = np.random.default_rng(20_240_229)
#: A random odd value for each byte, white space 0, upper case as lower case.
BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
BYTES[[32, 9, 10, 11, 12, 13]] = 0
PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; different salts give independent hashes."""
    out = values + np.uint64(salt * STEP % (1 << 64))
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


class Shingler:
    """Turns a text's bytes into its set of shingle hashes."""

    def __init__(self) -> None:
        self.powers = np.ones(1, dtype=np.uint64)

    def __call__(self, body: bytes) -> np.ndarray:
        data = np.frombuffer(body, dtype=np.uint8)
        values = BYTES[data]
        inside = values != 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(inside) and inside[0]:
            starts = np.concatenate([[0], starts])
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        if len(self.powers) < len(data):
            self.powers = np.cumprod(np.full(2 * len(data), STEP, dtype=np.uint64), dtype=np.uint64)
        # a word's hash may not depend on where it stands, so each byte is weighed by its place in the word
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
            np.concatenate([np.zeros(starts[0], int), np.arange(starts[0], len(data)) - np.repeat(
                starts, np.diff(np.append(starts, len(data))))])
        words = mix(np.add.reduceat(values * self.powers[place], starts))
        length = min(SHINGLE, len(words))
        last = len(words) - length + 1
        grams = sum(words[k:k + last] * PLACES[k] for k in range(length))
        return np.unique(mix(grams, length))


def signatures(shingles: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    """The signatures of one set, in every size band where it may have a partner."""
    size = len(shingles)
    if not size:
        return shingles
    differing = size // 4
    own = size.bit_length()
    bands = [own] if (size * 5 // 4).bit_length() == own else [own, own + 1]
    found = []
    for band in bands:
        parts = np.uint64(max(2, (1 << band) * 4 // 5))
        part = mix(shingles, 1) % parts
        order = np.argsort(part, kind="stable")
        part, inside = part[order], shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        tokens = mix(np.add.reduceat(mix(inside, 2), starts) + part[starts], 100 + band)
        rarity = np.minimum.reduceat(commonness[(inside % np.uint64(SLOTS)).astype(np.int64)], starts)
        if len(tokens) > differing:
            found.append(tokens[np.lexsort((tokens, rarity))[:differing + 1]])
        else:
            found += [tokens, mix(shingles, 3)]
    return np.concatenate(found)


def shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by the size and the marks of their sets; a last row lists slots that many shingles share."""
    shingle, slots, schema = Shingler(), np.zeros(SLOTS, dtype=np.int64), None
    for batch in batches:
        sizes, marks = [], []
        for text in batch.column("body"):
            found = shingle(text.as_buffer().to_pybytes() if text.is_valid else b"")
            sizes.append(len(found))
            marks.append(parity_marks(found))
            np.add.at(slots, (found % np.uint64(SLOTS)).astype(np.int64), 1)
        kept = batch.drop_columns(["body"])
        out = pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes, pa.int64()), pa.array(marks, pa.list_(pa.int64())),
                                          pa.nulls(len(sizes), pa.list_(pa.int32()))],
                                         [*kept.schema.names, "n_shingles", "marks", "common"])
        schema = out.schema
        yield out
    if schema is not None:
        common = np.flatnonzero(slots > 1.5 * slots.mean() + 8).astype(np.int32)
        last = [pa.nulls(1, field.type) for field in schema][:-1] + [pa.array([common], pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(last, schema.names)


def packed_signatures(commonness: np.ndarray, buckets: int):
    """A function for ``mapInArrow`` from (node, body) to signatures packed by ``bucket``.

    One row holds many signatures: 4 bytes each beside their bucket, and 8 bytes for the node.
    Unequal signatures that look the same this way only add candidates, which are compared anyway.
    """

    def pack(found: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        tokens, owners = np.concatenate(found), np.concatenate(nodes)
        bucket = (tokens >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, tokens, owners = bucket[order], tokens[order].astype(np.uint32), owners[order]
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[np.append(0, cuts)].astype(np.int64)),
             pa.array([part.tobytes() for part in np.split(tokens, cuts)], pa.binary()),
             pa.array([part.tobytes() for part in np.split(owners, cuts)], pa.binary())], ["bucket", "tokens", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, found, nodes, held = Shingler(), [], [], 0
        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), batch.column("body")):
                tokens = signatures(shingle(text.as_buffer().to_pybytes()), commonness)
                if len(tokens):
                    found.append(tokens)
                    nodes.append(np.full(len(tokens), node, dtype=np.int64))
                    held += len(tokens)
                if held >= PACKED:
                    yield pack(found, nodes)
                    found, nodes, held = [], [], 0
        if held:
            yield pack(found, nodes)

    return run


def shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: (token, node, first) of the signatures that different nodes share.

    All rows of a bucket must follow each other in one partition; one bucket is held at a time. Only
    the first node of each signature is remembered, so a signature that very many texts share takes
    no more memory than others. It is the smallest node of those merged first, so that signatures
    with the same texts mostly have the same one, and it stands beside every node of the signature.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    seen, first, told = none
    tokens, nodes, held, current = [], [], 0, None

    def merge() -> pa.RecordBatch:
        nonlocal seen, first, told, tokens, nodes, held
        old = len(seen)
        token, node = np.concatenate([seen, *tokens]), np.concatenate([first, *nodes])
        order = np.argsort(token, kind="stable")  # what was seen before stays first
        token, node = token[order], node[order]
        starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        known = np.append(told, np.zeros(len(token) - old, bool))[order][starts]
        seen, first = token[starts], np.where(order[starts] < old, node[starts], np.minimum.reduceat(node, starts))
        firsts = np.repeat(first, np.diff(np.append(starts, len(token))))
        other = node != firsts
        shared = np.logical_or.reduceat(other, starts)
        new, told = shared & ~known, known | shared
        tokens, nodes, held = [], [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(token[other], seen[new]).view(np.int64)), pa.array(np.append(node[other], first[new])),
             pa.array(np.append(firsts[other], first[new]))], ["token", "node", "first"])

    for batch in batches:
        for bucket, packed, owners in zip(*(batch.column(name).to_pylist() for name in ("bucket", "tokens", "nodes"))):
            if bucket != current:
                if held:
                    yield merge()
                (seen, first, told), current = none, bucket
            tokens.append(np.frombuffer(packed, np.uint32).astype(np.uint64) | np.uint64(bucket << 32))
            nodes.append(np.frombuffer(owners, np.int64))
            held += len(nodes[-1])
            if held >= max(PACKED, len(seen)):
                yield merge()
    if held:
        yield merge()


def parity_marks(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of as many marks as the set is large, packed into longs.

    Two sets differ in at least as many shingles as marks, so unlike sets show without their shingles.
    The number of marks is a power of two: folding the halves gives the marks of half as many.
    """
    marks = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % marks, minlength=marks) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the whole shingle set of each node."""
    shingle = Shingler()
    for batch in batches:
        sets = [shingle(text.as_buffer().to_pybytes()) for text in batch.column("body")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def text_node() -> Column:
    """The node of a row: equal for texts that differ in the case of A-Z only."""
    return F.xxhash64(ascii_lower(F.col("text")))


def close_pairs(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Those pairs that the marks of their sets don't tell apart.

    Sets that overlap by 80 % of their union differ in a ninth of their summed sizes at most, so the
    smaller has four fifths of the larger's size. The marks show at most as many differences.
    """
    width = F.least(F.size("marks_a"), F.size("marks_b"))

    def folded(marks: str) -> Column:
        return F.when(F.size(marks) == width, F.col(marks)).otherwise(
            F.zip_with(F.slice(marks, 1, width), F.slice(marks, width + 1, width), lambda x, y: x.bitwiseXOR(y)))

    differing = F.aggregate(F.zip_with(folded("marks_a"), folded("marks_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    return pairs.join(marks.toDF("a", "size_a", "marks_a"), "a").join(marks.toDF("b", "size_b", "marks_b"), "b").where(
        (F.least("size_a", "size_b") * 5 >= F.greatest("size_a", "size_b") * 4)
        & (differing * 9 <= F.col("size_a") + F.col("size_b"))).select("a", "b")


def close_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the pairs of each group that ``close_pairs`` would keep.

    Rows are sorted by group and by a pair of tiles, ``low`` and ``high``. They hold the texts of
    both tiles, which are compared with each other; of one tile, if both are the same.
    """

    def compare(rows: list[tuple], crossing: bool) -> Iterator[np.ndarray]:
        nodes, tiles, parts, sizes = (np.array(column) for column in zip(*(row[:4] for row in rows)))
        widths = np.array([len(row[4]) for row in rows])
        for width in np.unique(widths):
            # sets with twice as many marks are compared by half of them
            near = np.flatnonzero((widths == width) | (widths == 2 * width))
            near = near[np.argsort(widths[near], kind="stable")]
            marks = np.array([np.bitwise_xor.reduce(np.reshape(rows[i][4], (-1, width)), axis=0) for i in near])
            for at in range(int((widths == width).sum())):
                one, others = near[at], near[at + 1:]
                differing = np.bitwise_count(marks[at + 1:] ^ marks[at]).sum(axis=1, dtype=np.int64)
                kept = (differing * 9 <= sizes[one] + sizes[others]) & (parts[one] != parts[others]) & (
                    np.minimum(sizes[one], sizes[others]) * 5 >= np.maximum(sizes[one], sizes[others]) * 4)
                if crossing:
                    kept &= tiles[one] != tiles[others]
                if kept.any():
                    found = nodes[others[kept]]
                    yield np.stack([np.minimum(nodes[one], found), np.maximum(nodes[one], found)])

    def close(rows: list[tuple], key: tuple) -> Iterator[pa.RecordBatch]:
        found = list(compare(rows, key[1] != key[2])) if len(rows) > 1 else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], ["a", "b"])

    key, rows = None, []
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in ("first", "low", "high")))
        columns = [batch.column(name).to_pylist() for name in ("node", "tile", "component", "size")]
        for new, *row, marks in zip(keys, *columns, batch.column("marks")):
            if new != key:
                yield from close(rows, key)
                key, rows = new, []
            rows.append((*row, marks.values.to_numpy().view(np.uint64)))
    yield from close(rows, key)


def linked_pairs(pairs: DataFrame, docs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Those close pairs whose sets overlap by at least 80 % of their union.

    ``spellings`` has each ``node`` with the hashes of its texts as they are written. One text of each
    node concerned is picked by that hash, so only the picked ones are lower-cased again. The hashes
    are written first: where they are few, Spark knows it and doesn't shuffle the other texts.
    """
    close = stage(pairs, "close-pairs")
    nodes = close.select("a").union(close.select("b")).distinct().toDF("node")
    needed = stage(spellings.join(nodes, "node").groupBy("node").agg(F.min("spelling").alias("spelling")).select("spelling"),
                   "close-texts")
    picked = docs.select("text").join(needed, F.xxhash64("text") == F.col("spelling"), "left_semi")
    whole = stage(picked.select(text_node().alias("node"), F.col("text").cast("binary").alias("body")).dropDuplicates(
        ["node"]).mapInArrow(set_rows, "node long, shingles array<bigint>"), "shingle-sets")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    return close.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b").select(
        "a", "b", shared.alias("shared"), sizes.alias("sizes")).where(
        F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * 80).select("a", "b")


def near_duplicate_groups(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of every row with ``n_shingles``, ``node`` and ``component``.

    Rows with an equal ``component`` are linked, directly or through others. Rows without words
    have none.
    """
    bodies = docs.select(*keys, text_node().alias("node"), F.xxhash64("text").alias("spelling"),
                         F.col("text").cast("binary").alias("body"))
    # the last row of a task lists slots only, so every other column may be null
    schema = StructType([StructField(f.name, f.dataType) for f in bodies.drop("body").schema]).add(
        "n_shingles", "long").add("marks", ArrayType(LongType())).add("common", ArrayType(IntegerType()))
    counted = stage(bodies.mapInArrow(shingle_counts, schema), "shingle-counts")
    commonness = np.zeros(SLOTS, dtype=np.int64)
    for slot, parts in counted.select(F.explode("common").alias("slot")).groupBy("slot").count().collect():
        commonness[slot] = parts
    rows = counted.where("common is null").drop("common", "marks", "spelling")
    spellings = counted.where("n_shingles > 0").select("node", "spelling")
    marks = counted.where("n_shingles > 0").select("node", F.col("n_shingles").alias("size"), "marks").dropDuplicates(["node"])

    # texts that share a signature; most signatures belong to one text and go no further
    texts = bodies.where("body is not null").select("node", "body")
    tasks = 1 + (counted.agg(F.sum("n_shingles")).first()[0] or 0) // (3 * PER_TASK)
    tokens = texts.mapInArrow(packed_signatures(commonness, 16 * tasks), "bucket long, tokens binary, nodes binary").repartition(
        tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(shared_signatures, "token long, node long, first long")
    # texts mostly share many signatures or none, so there are far fewer pairs than signatures
    groups = stage(tokens.select("first", "node").distinct(), "signature-groups")
    pairs = groups.where("first != node").select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = stage(linked_pairs(close_pairs(pairs, marks), docs, spellings), "near-links")
    joined = connected_components(links)

    # members of one signature group that are still apart; signatures with the same first text have
    # much the same members, so they are taken together
    placed = groups.join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        "first", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("first").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count("*") / TILE).cast("int").alias("tiles")
    ).where("least != most").select("first", "tiles")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    apart = placed.join(split, "first").withColumn("tile", tile).join(marks, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "first", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "node", "tile", "component", "size", "marks")
    keys = ["first", "low", "high"]
    rest = apart.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(close_members, "a long, b long").distinct()
    found = connected_components(links.union(linked_pairs(rest, docs, spellings)))
    return rows.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set and the smallest doc_id it is linked to."""
    groups = stage(near_duplicate_groups(documents(spark, folder), ["doc_id"]), "near-groups")
    smallest = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return groups.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
