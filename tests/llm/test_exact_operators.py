"""Text operators against brute force, on small made-up rows with nulls, ties and copies."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_near_duplicate
from ferry.llm import near_duplicates, repeated_spans
from ferry.llm.decontamination import find_contamination
from ferry.llm.mixing import emit_mix, plan_mix
from ferry.llm.near_duplicates import near_duplicate_groups
from ferry.llm.quality_rules import judge_quality
from ferry.llm.repeated_spans import remove_repeated_spans
from ferry.llm.sharding import shard_corpus
from ferry.session import stage

SCHEMA = "doc_id long, text string, source string, node string, slot string, copies string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented texts: copies, edited copies, a passage in many texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{n}é" for n in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    base = rng.choices(words, k=150)
    texts = [None, "", "   \n\t", "one", "ONE", "a b c d", "A b c d", "es " * 300, "line\nline\n\nline"]
    for edits in range(24):
        near = list(base)
        for at in rng.sample(range(150), edits // 2):
            near[at] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(rng.choices(words, k=rng.randrange(5, 90))) + "\n" + passage for _ in range(12)]
    texts += [" ".join(base)] * 3
    rows = [(i, text, f"s{i % 4}" if i % 9 else None) for i, text in enumerate(texts)]
    rows += [rows[10], rows[10], (None, "nameless text", "s1")]
    return [(*row, "x", "y", "z", "q") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_find_every_link(docs):
    got = near_duplicate_groups(docs, ["doc_id", "text"]).collect()
    sets = [shingles(row.text) for row in got]
    group = list(range(len(got)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    assert [row.n_shingles for row in got] == [len(s) for s in sets]
    assert all((row.component is None) == (not s) for row, s in zip(got, sets))
    for i in range(len(got)):
        for j in range(i):
            if sets[i] and sets[j]:
                assert (group[i] == group[j]) == (got[i].component == got[j].component)


def test_one_of_many_equal_rows_stays(spark):
    text = "one text that was delivered many times over"
    rows = [(7, text)] * 5 + [(None, "a nameless text that came with every delivery")] * 5 + [(8, text), (9, ""), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_near_duplicate(spark, table, "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[5], (9, ""), (9, "")])


def test_repeated_spans_match_a_plain_search(docs):
    got = remove_repeated_spans(docs, ["doc_id", "text"]).collect()
    seen = Counter()
    for row in got:
        body = (row.text or "").encode()
        seen.update(body[i:i + 200] for i in range(len(body) - 199))
    for row in got:
        body = (row.text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 199):
            if seen[body[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone) if not g)
        assert row.n_bytes == len(body) and sum(s.end - s.start for s in row.removed) == sum(gone)


def test_a_passage_in_many_texts_is_not_gathered(docs, monkeypatch):
    compare = repeated_spans.compare_pieces

    def few_pieces(batches):
        seen = Counter()
        for batch in batches:
            seen.update(batch.column("anchor").to_pylist())
            assert max(seen.values(), default=0) <= 4
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeated_spans, "CROWD", 4, raising=False)
    monkeypatch.setattr(repeated_spans, "compare_pieces", few_pieces)
    test_repeated_spans_match_a_plain_search(docs)


def test_a_piece_of_many_texts_is_compared_once(docs, monkeypatch):
    compare = repeated_spans.compare_pieces

    def different_pieces(batches):
        seen = Counter()
        for batch in batches:
            seen.update(batch.column("piece").to_pylist())
            assert max(seen.values(), default=0) <= 1
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeated_spans, "compare_pieces", different_pieces)
    test_repeated_spans_match_a_plain_search(docs)


def test_contamination_covers_short_and_long_items(spark, docs):
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    long_text = next(t for t in texts if t and len(t.split()) > 100)
    items = [(1, " ".join(long_text.split()[20:40])), (2, "a b c"), (3, None), (4, ""), (2, "a b c"), (5, "nowhere to be found")]
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    assert len(got) == docs.count() and any(row.n_hit for row in got)
    for row in got:
        words, hit, items_hit = word.findall((row.text or "").lower()), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items_hit |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(items_hit))


def test_quality_counts(docs):
    for row in judge_quality(docs).collect():
        text = row.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_stop_words_in_any_case_and_short_texts_without_them(spark):
    # made-up sentences: a short one without stop words, long ones with and without
    filler = " ".join(f"word{n}" for n in range(40))
    texts = ["Fresh bread, warm soup, good friends, long evenings, quiet streets everywhere.",
             f"The {filler}", f"{filler} (den), {filler[::-1]}", filler]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [row.n_stop_kinds for row in rows] == [0, 1, 1, 0]
    assert [row.kept for row in rows] == [True, True, True, False]


def test_a_filter_on_quality_keeps_the_text_split_once(docs):
    kept = judge_quality(docs).where("kept").select("doc_id")
    assert kept.count() == sum(row.kept for row in judge_quality(docs).collect())


def test_shards_are_equal_and_gapless(docs):
    rows = shard_corpus(docs, 7, bucket_bytes=4_000).collect()
    shards = {}
    for row in rows:
        shards.setdefault(row.shard, []).append(row.slot)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_mix_respects_targets_and_caps(docs):
    planned = plan_mix(docs)
    rows = planned.collect()
    sizes, targets = {}, {}
    for row in rows:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert all(0 <= row.copies <= 2 for row in rows)
    assert emit_mix(planned).count() == sum(row.copies for row in rows)
    assert sorted(map(str, rows)) == sorted(map(str, plan_mix(docs.repartition(5)).collect()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicate_groups(none, ["doc_id"]), remove_repeated_spans(none, ["doc_id"]),
                   find_contamination(none, bench), judge_quality(none), shard_corpus(none, 3), plan_mix(none)):
        assert result.count() == 0



def test_shared_signatures_over_many_small_merges(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(near_duplicates, "PACKED", 4)
    random = np.random.default_rng(3)
    tokens, nodes = random.integers(0, 60, 200), random.integers(0, 20, 200)
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([0]), pa.array([tokens[i:i + 5].astype(np.uint32).tobytes()]), pa.array([nodes[i:i + 5].tobytes()])],
        ["bucket", "tokens", "nodes"]) for i in range(0, 200, 5)]
    found = {(t, n) for out in near_duplicates.shared_signatures(iter(batches))
             for t, n in zip(out.column("token").to_pylist(), out.column("node").to_pylist())}
    rows = set(zip(tokens.tolist(), nodes.tolist()))
    assert found == {(t, n) for t, n in rows if any(u == t and m != n for u, m in rows)}


def test_shared_signatures_name_one_text_of_each(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(near_duplicates, "PACKED", 4)
    tokens, nodes = [5, 5, 6, 6, 7, 7, 5, 6, 5], [30, 20, 20, 30, 9, 9, 10, 40, 20]
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([0]), pa.array([np.uint32(tokens[i:i + 4]).tobytes()]), pa.array([np.int64(nodes[i:i + 4]).tobytes()])],
        ["bucket", "tokens", "nodes"]) for i in (0, 4, 8)]
    found = {(row["token"], row["node"], row["first"]) for out in near_duplicates.shared_signatures(iter(batches))
             for row in out.to_pylist()}
    assert found == {(5, 20, 20), (5, 30, 20), (5, 10, 20), (6, 20, 20), (6, 30, 20), (6, 40, 20)}


def test_texts_that_share_many_signatures_are_one_row(docs, monkeypatch):
    written = {}

    def keep(df, label):
        written[label] = stage(df, label)
        return written[label]

    monkeypatch.setattr(near_duplicates, "stage", keep)
    near_duplicate_groups(docs, ["doc_id"])
    groups = [(row["first"], row["node"]) for row in written["signature-groups"].collect()]
    assert len(groups) == len(set(groups)) > 20


def test_near_duplicates_in_any_spelling(spark):
    """Null and empty texts, equal rows and texts that differ in case only."""
    words = [f"word{n}" for n in range(60)]
    text, near = " ".join(words), " ".join(words[:-2] + ["other", "end"])
    rows = [(1, text.upper()), (2, text), (2, text), (3, near), (4, near.title()), (None, text), (5, None), (6, " "), (7, "alone")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), ["doc_id"]).collect()
    assert Counter(row.doc_id for row in found) == Counter(doc_id for doc_id, _ in rows)
    groups = {row.doc_id: row.component for row in found}
    assert len({groups[n] for n in (1, 2, 3, 4, None)}) == 1 and groups[5] is None and groups[6] is None
    assert groups[7] not in (None, groups[1])


def test_near_duplicates_in_small_tiles(docs, monkeypatch):
    whole = {(row.doc_id, row.text): row.component for row in near_duplicate_groups(docs, ["doc_id", "text"]).collect()}
    monkeypatch.setattr(near_duplicates, "TILE", 3)
    tiled = {(row.doc_id, row.text): row.component for row in near_duplicate_groups(docs, ["doc_id", "text"]).collect()}
    assert tiled == whole and len(set(whole.values())) > 5
