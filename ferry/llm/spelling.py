"""Group spelling variants: words one edit apart, with the rarer one pointing at the common one.

Words are runs of Latin letters, A-Z lower-cased. Two words are near when one inserted, deleted or
replaced letter turns one into the other. Near words are found by scanning sorted lists with an edit
matrix: two neighbours in a sorted list share a prefix, so the rows of the matrix for that prefix
are kept, and once a prefix is more than one edit away, all words that start with it are skipped.

The lists are made so that no task holds the whole vocabulary. A word is cut into pieces of about
two letters. One edit touches one piece, so two near words agree in all letters before and after it;
words are grouped by those letters, once for each piece, and only the pieces are compared. A group
of words up to 24 letters can't hold more words than there are pieces of two or three letters.

Null and empty texts have no words. Repeated rows count each time. Only ``text`` is read, so other
columns may have any name. Empty tables give empty results.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import stage

#: Latin-1 bytes: letters stay, A-Z become a-z, and all else separates words.
LATIN_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
MOST_HELD_WORDS = 500_000
MOST_PIECES = 12
LAST_CHARACTER = "\U0010ffff"


def count_letter_runs(least_letters: int):
    """A function for ``mapInArrow`` that turns texts into words with their counts so far."""

    def emit(counts: Counter) -> Iterator[pa.RecordBatch]:
        kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_letters]
        for start in range(0, len(kept), 50_000):
            words, numbers = zip(*kept[start:start + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # characters outside Latin-1 become '?', which separates words as they do
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(LATIN_LETTERS).split())
                if len(counts) > MOST_HELD_WORDS:
                    yield from emit(counts)
                    counts.clear()
        yield from emit(counts)

    return run


def vocabulary(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """The words of at least ``least_letters`` letters that occur ``least_count`` times or more, with ``n``."""
    partial = docs.select("text").mapInArrow(count_letter_runs(least_letters), "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def pieces_of(words: DataFrame) -> DataFrame:
    """Every word once for each of its pieces: the ``piece``, and the letters ``around`` it.

    A pair may differ in length by one. So a word is cut twice: as the shorter or equal word of a
    pair (``extra`` 0) and as the longer one (``extra`` 1), by the length of the shorter.
    """
    cut = words.where("length(word) > 1").select(
        "word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra")).withColumn(
        "base", F.length("word") - F.col("extra")).withColumn(
        "pieces", F.least(F.ceil(F.col("base") / 2), F.lit(MOST_PIECES)).cast("int"))
    placed = cut.withColumn("piece_no", F.explode(F.sequence(F.lit(1), F.col("pieces")))).withColumns({
        "head": F.expr("int((piece_no - 1) * base div pieces)"), "end": F.expr("int(piece_no * base div pieces)")})
    return placed.select(
        F.concat_ws(" ", F.hex("base"), F.hex("piece_no"), F.expr("left(word, head)"),
                    F.expr("right(word, base - end)")).alias("around"),
        F.expr("substring(word, head + 1, end + extra - head)").alias("piece"),
        "word", "n", "extra", (F.col("piece_no") == F.col("pieces")).alias("last"))


def next_band(band: tuple[int, ...], matches: int) -> tuple[int, ...]:
    """The cells beside the diagonal of the edit matrix, one row further.

    Row r holds the edits between the first r letters of a listed word and the first r - 1, r and
    r + 1 letters of the query; more than one counts as two. The bits of ``matches`` tell which
    letters of the query that lead to those cells equal the word's new letter.
    """
    left, middle, right = band
    one = min(left + 1 - (matches & 1), middle + 1, 2)
    two = min(middle + 1 - (matches >> 1 & 1), one + 1, right + 1, 2)
    return one, two, min(right + 1 - (matches >> 2), two + 1, 2)


BANDS = list(product(range(3), repeat=3))
NEXT_ROW = [[BANDS.index(next_band(band, matches)) for matches in range(8)] for band in BANDS]
FIRST_ROW, TOO_FAR = BANDS.index((2, 0, 1)), BANDS.index((2, 2, 2))


def shared_prefix(one: str, other: str) -> int:
    """How many letters two texts have in common from the start."""
    length = 0
    for a, b in zip(one, other):
        if a != b:
            break
        length += 1
    return length


def near_in_list(words: list[str]) -> Iterator[tuple[int, int]]:
    """The places of all pairs in a sorted list of different words that are exactly one edit apart."""
    shared = [0, *map(shared_prefix, words, words[1:]), 0]
    rows = [FIRST_ROW] * (max(map(len, words)) + 1)
    for number, word in enumerate(words):
        query = f" {word}    "
        place, kept = number + 1, 0
        while place < len(words):
            listed = words[place]
            depth, row = kept, rows[kept]
            while depth < len(listed) and row != TOO_FAR:
                letter = listed[depth]
                row = NEXT_ROW[row][(letter == query[depth]) + 2 * (letter == query[depth + 1])
                                    + 4 * (letter == query[depth + 2])]
                depth += 1
                rows[depth] = row
            place += 1
            kept = shared[place]
            if row != TOO_FAR:
                if abs(offset := len(word) - len(listed)) < 2 and BANDS[row][offset + 1] == 1:
                    yield number, place - 1
            elif kept >= depth:
                # nothing that starts like this is near: go on where words start otherwise
                beyond = bisect_left(words, listed[:depth] + LAST_CHARACTER, place)
                place, kept = beyond, shared_prefix(listed, words[beyond]) if beyond < len(words) else 0


def compare_group(rows: list[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """Near pairs among words that agree around one piece, each pair in one group only."""
    rows.sort()
    for i, j in near_in_list([row[0] for row in rows]):
        one, other = rows[i], rows[j]
        if one[3] and other[3]:
            continue  # both are the longer word: they meet where they are cut by their own length
        if not one[4]:
            # a letter put in at the end of a piece belongs to the next one
            shorter = min(one[0], other[0], key=len)
            if len(one[0]) != len(other[0]) and max(one[0], other[0], key=len).startswith(shorter):
                continue
        yield one[1], one[2], other[1], other[2]


def scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``, over rows sorted by ``around``: both directions of every near pair."""
    around, group, found = None, [], []

    def flush() -> pa.RecordBatch:
        words, near, counts = zip(*found)
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(near), pa.array(counts, pa.int64())],
                                          ["word", "near", "near_n"])

    def close() -> None:
        if len(group) > 1:
            for one, n, other, m in compare_group(group):
                found.append((one, other, m))
                found.append((other, one, n))

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("around", "piece", "word", "n", "extra", "last")]
        for key, *row in zip(*columns):
            if key != around:
                close()
                around, group = key, []
                if len(found) > 20_000:
                    yield flush()
            group.append(tuple(row))
    close()
    if found:
        yield flush()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words exactly one edit apart, in both directions: ``word``, ``near``, ``near_n``."""
    grouped = pieces_of(words).repartition("around").sortWithinPartitions("around")
    return grouped.mapInArrow(scan_groups, "word string, near string, near_n long")


def spelling_groups(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word with the spelling it is probably meant to have.

    ``form`` is the most frequent near word (the first in code-point order among equals) if it
    occurs at least ``ratio`` (above 1) times as often, else null; ``root`` is where following the forms ends.
    ``n`` and ``form_n`` are the counts of the word and its form, ``n_near`` is the number of near words.
    """
    words = stage(vocabulary(docs, least_letters, least_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form_n = -F.col("best.rank")
    linked = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("to")
    ).select("word", "to.form", "n", "n_near", "to.form_n"), "spelling-forms")

    # each form is ``ratio`` times as frequent as the word before it, which bounds the steps to a root
    most = linked.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")),
                      "spelling-roots")
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
