"""Remove passages that occur more than once anywhere in a corpus, judged on bytes.

A byte goes if it lies in a string of 200 bytes that also starts somewhere else, in the same text
or another one. Matches never cross texts.

Sorting or merging all suffixes would pass over every byte up to 200 times. Equal strings are found
by refinement instead. Every 200-byte string is filed under its anchor, the smallest hash among the
100-byte strings in it; equal strings have the same anchor at the same place. Anchors that occur
once rule out all their strings. The piece of a text around an anchor holds all strings filed there.
Pieces that occur twice are repeated whole, which their hashes tell. Only where an anchor has other
pieces as well, one of each is brought together, and their 200-byte strings compared. An anchor with
very many different pieces has their strings counted by hash, and no task has to hold them all.

Null texts are empty, and texts under 200 bytes lose nothing. Of a text that occurs several times,
every copy is removed whole. The first occurrence of a passage goes as well as the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import documents
from ferry.session import stage

SPAN = 200
ANCHOR = 100
CHUNK_ROWS = 4_000
#: Anchors with more different pieces than this have their strings counted instead of brought together.
CROWD = 2_000
#: Rows of one frequent string are dealt over so many keys.
SALTS = 256
_RANDOM = np.random.default_rng(20_230_607)
BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
LOW = np.uint64((1 << 32) - 1)


class StringHashes:
    """64-bit hashes of every string of a given length in some bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def between(self, data: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """The hashes of the stretches that lie between some places."""
        if len(self.powers) <= len(data):
            steps = np.full(2 * len(data), BASE, dtype=np.uint64)
            back = np.full(2 * len(data), pow(BASE, -1, 1 << 64), dtype=np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTES[data] * self.powers[:len(data)], out=sums[1:])
        found = (sums[end] - sums[start]) * self.inverses[start]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        return self.between(data, slice(0, len(data) - length + 1), slice(length, None))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchor_runs(hashes: StringHashes, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text, with the first and last 200-byte string filed under each."""
    if len(data) < SPAN:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    grams = hashes(data, ANCHOR)
    # of equal hashes the last wins, so equal strings choose alike wherever they stand
    ranked = (grams & ~LOW) | (LOW - np.arange(len(grams), dtype=np.uint64))
    least = sliding_least(ranked, SPAN - ANCHOR + 1)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:], [len(least)]]) - 1
    return grams[(LOW - (least[first] & LOW)).astype(np.int64)].view(np.int64), first, last


def text_pieces(hashes: StringHashes, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text, and for each the hash, start and end of the piece around it."""
    anchor, first, last = anchor_runs(hashes, data)
    return anchor, hashes.between(data, first, last + SPAN).view(np.int64), first, last + SPAN


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: each different piece of a (node, body), its anchor, and how many times the text has it."""
    hashes = StringHashes()
    for batch in batches:
        found = []
        for body in batch.column("body"):
            anchor, code, _, _ = text_pieces(hashes, np.frombuffer(body.as_buffer(), dtype=np.uint8))
            code, at, times = np.unique(code, return_index=True, return_counts=True)
            found.append((anchor[at], code, times))
        if found:
            nodes = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
            anchors, codes, times = (pa.array(np.concatenate(column)) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([anchors, codes, pa.array(nodes), times], ["anchor", "code", "node", "times"])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the stretches of each text that its repeated pieces cover, and the pieces to compare.

    Stretches have no ``piece``. Pieces to compare come with their bytes, and tell whether they are
    ``repeated`` whole and whether their anchor is ``crowded``.
    """
    hashes = StringHashes()
    for batch in batches:
        rows = []
        for node, body, *lists in zip(*[batch.column(c) for c in ("node", "body", "repeated", "compared", "crowded")]):
            data, node = body.as_py(), node.as_py()
            anchor, code, start, end = text_pieces(hashes, np.frombuffer(data, dtype=np.uint8))
            repeated, compared, crowded = (np.isin(code, codes.values.to_numpy()) for codes in lists)
            whole = np.flatnonzero(repeated)
            gaps = np.flatnonzero(np.diff(whole) != 1)
            if len(whole):
                rows += [(None, node, a, b, True, False, None) for a, b in zip(
                    start[whole[np.append(0, gaps + 1)]].tolist(), end[whole[np.append(gaps, len(whole) - 1)]].tolist())]
            sent = np.flatnonzero(compared | crowded)
            sent = sent[np.unique(code[sent], return_index=True)[1]]
            rows += [(a, node, b, e, r, c, data[b:e]) for a, b, e, r, c in zip(
                *[column[sent].tolist() for column in (anchor, start, end, repeated, crowded)])]
        for at in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows[at:at + 20_000]), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary()))],
                ["anchor", "node", "start", "end", "repeated", "crowded", "piece"])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def piece_hashes(hashes: StringHashes, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every 200-byte string in some pieces, with its piece and its place there."""
    sizes = np.array([len(p) for p in pieces])
    piece, at = spread(sizes - SPAN + 1)
    return hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), SPAN)[at + (np.cumsum(sizes) - sizes)[piece]], piece, at


def repeated_runs(hashes: StringHashes, table: pa.Table) -> pa.RecordBatch:
    """The stretches of pieces not repeated whole whose 200-byte strings occur twice among all the pieces."""
    found, piece, at = piece_hashes(hashes, table.column("piece").to_pylist())
    order = np.argsort(found, kind="stable")
    equal = found[order[1:]] == found[order[:-1]]
    twice = np.zeros(len(found), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    twice &= ~table.column("repeated").to_numpy()[piece]
    piece, at = piece[twice], at[twice]
    begin = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)])[:len(piece)])
    end = np.append(begin[1:], len(piece))[:len(begin)] - 1
    node, start = (table.column(c).to_numpy()[piece[begin]] for c in ("node", "start"))
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array((start + at[begin]).astype(np.int32)), pa.array((start + at[end] + SPAN).astype(np.int32))],
        ["node", "start", "end"])


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over pieces sorted by anchor: keeps an anchor's pieces together."""
    hashes, held = StringHashes(), None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows < CHUNK_ROWS:
            continue
        anchors = held.column("anchor").to_numpy()
        done = int(np.searchsorted(anchors, anchors[-1]))
        if done:
            yield repeated_runs(hashes, held.slice(0, done))
            held = held.slice(done)
    if held is not None and held.num_rows:
        yield repeated_runs(hashes, held)


def piece_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the hash and place of every 200-byte string in some pieces; those of repeated pieces have two uses."""
    hashes = StringHashes()
    for batch in batches:
        if not batch.num_rows:
            continue
        found, piece, at = piece_hashes(hashes, batch.column("piece").to_pylist())
        node, start, repeated = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "start", "repeated"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(node[piece]), pa.array((start[piece] + at).astype(np.int32)),
             pa.array(1 + repeated[piece].astype(np.int64))], ["string", "node", "place", "uses"])


def joined_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the stretches that neighbouring 200-byte strings of a text cover."""
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("places")
        text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
        place = places.flatten().to_numpy()
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        gaps = np.flatnonzero((np.diff(place) != 1) | (np.diff(text) != 0))
        first, last = np.append(0, gaps + 1), np.append(gaps, len(place) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch.column("node").to_numpy()[text[first]]), pa.array(place[first]),
             pa.array((place[last] + SPAN).astype(np.int32))], ["node", "start", "end"])


def used_twice(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` has more than one of the ``uses`` in all.

    Keys are counted and looked up together with a part of the node, so the rows of a frequent
    key are dealt over many tasks.
    """
    salted = rows.withColumn("salt", F.pmod("node", F.lit(SALTS)))
    repeated = salted.groupBy(key, "salt").agg(F.sum("uses").alias("uses")).groupBy(key).agg(
        F.sum("uses").alias("uses"), F.collect_list("salt").alias("salts")).where("uses > 1")
    return salted.join(repeated.select(key, F.explode("salts").alias("salt")), [key, "salt"], "left_semi").drop("salt")


def crowded_spans(pieces: DataFrame) -> DataFrame:
    """The repeated stretches among different pieces too many to be brought together, as (node, start, end)."""
    strings = pieces.mapInArrow(piece_strings, "string long, node long, place int, uses long")
    lone = used_twice(strings, "string").where("uses = 1").groupBy("node").agg(F.collect_list("place").alias("places"))
    return lone.mapInArrow(joined_places, "node long, start int, end int")


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: merges each text's spans and takes them out."""
    for batch in batches:
        merged, kept = [], []
        for body, spans, copies in zip(*[batch.column(c).to_pylist() for c in ("body", "spans", "copies")]):
            out: list[list[int]] = [[0, len(body)]] if copies > 1 and len(body) >= SPAN else []
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if out and span[0] <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], span[1])
                else:
                    out.append(list(span))
            edges = [0, *[edge for span in out for edge in span], len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            merged.append([{"start": a, "end": b} for a, b in out])
        keys = batch.drop_columns(["body", "spans", "copies"])
        removed = pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array([len(b) for b in batch.column("body").to_pylist()], pa.int64()),
                                          removed, pa.array(kept, pa.binary())], [*keys.schema.names, "n_bytes", "removed", "kept"])


def remove_repeated_spans(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of every row with ``n_bytes``, the ``removed`` spans and the ``kept`` bytes."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    bodies = docs.select(*keys, F.xxhash64(body).alias("node"), body.alias("body"))
    texts = bodies.select("node", "body").where(F.octet_length("body") >= SPAN)
    by_anchor, by_piece = Window.partitionBy("anchor"), Window.partitionBy("anchor", "code")
    # copies of a text have the same node, and count once
    used = texts.mapInArrow(anchor_rows, "anchor long, code long, node long, times long").repartition("anchor").select(
        "anchor", "code", "node", F.lag("node").over(by_piece.orderBy("node")).alias("previous"),
        ((F.min("node").over(by_piece) != F.max("node").over(by_piece)) | (F.max("times").over(by_piece) > 1)).alias("repeated")).where(
        "previous is null or previous != node")
    different = F.count_if(F.col("previous").isNull()).over(by_anchor)
    # the first text with a piece gives it for comparison, if its anchor has others and not all are repeated
    given = F.col("previous").isNull() & (different > 1) & (F.count_if(~F.col("repeated")).over(by_anchor) > 0)
    marked = used.select("code", "node", "repeated", given.alias("given"), (different > CROWD).alias("crowded")).where("repeated or given")
    spots = stage(marked.groupBy("node").agg(*[F.collect_list(F.when(F.expr(which), F.col("code"))).alias(name) for name, which in (
        ("repeated", "repeated"), ("compared", "given and not crowded"), ("crowded", "given and crowded"))]), "repeated-anchors")
    found = stage(texts.join(spots.select("node"), "node", "left_semi").dropDuplicates(["node"]).join(spots, "node").mapInArrow(
        surroundings, "anchor long, node long, start int, end int, repeated boolean, crowded boolean, piece binary"), "repeated-pieces")

    pieces = found.where("piece is not null")
    compared = found.where("piece is null").select("node", "start", "end").union(
        pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            compare_pieces, "node long, start int, end int"))
    crowded = pieces.where("crowded")
    if not crowded.isEmpty():
        compared = compared.union(crowded_spans(crowded))
    spans = stage(compared.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    copies = bodies.groupBy("node").agg(F.count("*").alias("copies"))
    marks = copies.join(spans, "node", "left").where("copies > 1 or spans is not null")
    marked = bodies.join(marks, "node", "left").drop("node").withColumn("copies", F.coalesce("copies", F.lit(1)))
    schema = docs.select(*keys).schema.add("n_bytes", "long").add(
        "removed", spans.schema["spans"].dataType).add("kept", "binary")
    return marked.mapInArrow(cut_spans, schema)


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses, with a digest of the bytes that stay."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_spans(documents(spark, folder), ["doc_id"]).select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
