"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from ferry.llm import ranking
from ferry.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)]
    total = sum(sum(counts.values()) for _, counts in counted)
    holders = Counter(term for _, counts in counted for term in counts)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df + 1))) for t, df in holders.items()}
    expected = []
    for item_id, text, *_ in set(queries):
        scores = []
        for doc_id, counts in counted:
            m = 25 + 75 * sum(counts.values()) * len(counted) // total
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        expected += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:k], 1)]
    return sorted(expected, key=str)


@pytest.fixture(scope="module")
def texts():
    # invented texts over a skewed vocabulary, with copies, a very long one, and odd rows
    rng = random.Random(4)
    words = [f"{'éXy'[n % 3]}{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    made = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randrange(1, 120))) for _ in range(700)]
    made += made[:5] * 30 + [None, "", "?!", "Xy0 " * 30_000]
    return list(enumerate(made)) + [(None, made[0]), (3, made[3])]


@pytest.mark.parametrize("entries,first_read", [(2_000_000, 256), (500, 2)])
def test_ranks_match_scoring_all(spark, texts, monkeypatch, entries, first_read):
    monkeypatch.setattr(ranking, "FIRST_READ", first_read)
    monkeypatch.setattr(ranking, "SEGMENT_ENTRIES", entries)
    monkeypatch.setattr(ranking, "QUERY_BLOCK_BYTES", 4000)
    queries = [(n, texts[n * 7][1]) for n in range(30)] + [(1, texts[7][1]), (90, None), (91, "unheard of"), (None, "É3 é3 x1")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, query string, score int")
    asked = spark.createDataFrame([(*row, 5) for row in queries], "item_id int, text string, rank int")
    got = sorted(map(tuple, rank_documents(docs.repartition(3), asked, 6).collect()), key=str)
    assert got == plain_ranking(texts, queries, 6)


def test_reading_in_small_steps_gives_exact_lists(texts):
    import pyarrow as pa

    # the lists themselves, read two entries at a time
    rng = random.Random(1)
    rows = [{"id": n, "length": 9, "terms": t, "counts": [rng.randrange(1, 9) for _ in t]}
            for n in range(300) for t in [rng.sample(range(1, 12), rng.randrange(0, 8))]]
    kinds = pa.schema([("id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    lists = ranking.Lists(pa.Table.from_pylist(rows, schema=kinds), 300, 2700)
    for _ in range(40):
        weights = {t: rng.randrange(0, 50) for t in rng.sample(range(1, 14), 6)}
        scores = sorted(((-sum(weights.get(t, 0) * (10**9 * c // (1000 * c + 800)) for t, c in zip(row["terms"], row["counts"])),
                          row["id"]) for row in rows))
        ranking_step, ranking.FIRST_READ = ranking.FIRST_READ, 2
        places, found = lists.best(weights, 5, 1)
        ranking.FIRST_READ = ranking_step
        assert list(zip((-found).tolist(), places.tolist())) == [row for row in scores[:5] if row[0]]


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[:5], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "é0")], "item_id long, text string")
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0
