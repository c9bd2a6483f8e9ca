"""Estimates, samples, inferred types and plate-linked groups, checked against exact
or brute-force versions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferry.operators import validation
from ferry.operators.collection import stratified_sample
from ferry.plans import collection, feeds, text, topic


def test_approx_distinct_words_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = text.approx_distinct_words(spark, folder).first()[0]
    exact = text.word_count_table(spark, folder).count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{folder}/topic_messages.parquet")
    exact = {r.topic: (r.m, r.k) for r in raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("key").alias("k")).collect()}
    for r in topic.approx_distinct_keys_per_topic(spark, folder).collect():
        m, k = exact[r.topic]
        assert r.messages == m and abs(r.distinct_keys - k) <= 0.05 * k


def test_year_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    years = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/car_docs.parquet").collect():
        if r.make is not None and r.year is not None:
            years[r.make].append(r.year)
    got = collection.approx_year_quantiles_by_make(spark, folder).collect()
    assert {r.make for r in got} == set(years)
    for r in got:
        vals = sorted(years[r.make])
        n = len(vals)
        assert r.docs == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_sample_does_not_depend_on_input_splits(spark):
    docs = spark.range(200_000).selectExpr("cast(id as string) oid", "if(id % 3 = 0, null, 'm') make")
    one, many = [{r.oid for r in stratified_sample(docs.repartition(n), "make").collect()} for n in (1, 7)]
    assert one == many
    assert abs(len(one) - 20_000) < 50
    assert stratified_sample(docs, "make", 0.0).count() == 0
    assert stratified_sample(docs, "make", 1.0).count() == 200_000


def test_sample_is_repeatable_and_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    first = collection.sample_records_by_make(spark, folder)
    rows = first.collect()
    again = collection.sample_records_by_make(spark, folder.rstrip("/")).collect()
    assert Counter(rows) == Counter(again)
    assert len({r.oid for r in rows}) == len(rows)
    docs = spark.read.parquet(f"{folder}/car_docs.parquet").collect()
    stored = {d._id.oid: (d.licensePlate, d.make, d.model, d.year) for d in docs}
    sizes = Counter(d.make for d in docs)
    taken = Counter(r.make for r in rows)
    for r in rows:
        assert stored[r.oid] == (r.licensePlate, r.make, r.model, r.year)
    for make, n in sizes.items():
        spread = 3 * math.sqrt(0.09 * n) + 1
        assert 0.1 * n - spread <= taken[make] <= 0.1 * n + spread


def test_infer_types_rules(spark):
    # Made-up column values for each inferred type.
    cols = {
        "i": ["1", "-2", "+3", "007", None],
        "b": ["1", "9999999999"],
        "d": ["1", "123456789012345678901234"],
        "f": ["1.5", "2", "-.5", "3e2"],
        "t": ["TRUE", "false"],
        "s": ["1", "1 2"],
        "n": [None, None],
        "z": ["0000000000000000000000000000000000000000000012"],
    }
    width = max(len(v) for v in cols.values())
    rows = [tuple(v[i] if i < len(v) else None for v in cols.values()) for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column: r.type for r in validation.infer_types(df, list(cols)).collect()}
    assert got == {"i": "int", "b": "bigint", "d": "decimal(24,0)", "f": "double", "t": "boolean",
                   "s": "string", "n": "string", "z": "int"}


def test_feed_types_and_preview(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    types = {r.column: r.type for r in feeds.infer_csv_types(spark, folder).collect()}
    assert types == dict.fromkeys(["_id", "licensePlate", "make", "model", "year"], "string")
    preview = feeds.inspect_csv(spark, folder).collect()
    rows = Counter(tuple(r) for r in
                   spark.read.parquet(f"{folder}/car_files.parquet").drop("source_file").collect())
    assert len(preview) == 20 and len(set(preview)) == 20
    assert all(tuple(r) in rows for r in preview)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_plate = defaultdict(list)
    for i, p in pairs:
        find(i)
        if p:
            by_plate[p].append(i)
    for ids in by_plate.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"

    def tidy_id(s):
        return s.translate(str.maketrans("ABCDEF", "abcdef"))

    def tidy_plate(p):
        if p is None:
            return None
        p = p.strip(" \t\n\r\x0b\x0c").upper()
        return p or None

    pairs = [(tidy_id(r._id.oid), tidy_plate(r.licensePlate))
             for r in spark.read.parquet(f"{folder}/car_docs.parquet").collect()]
    pairs += [(tidy_id(r._id), tidy_plate(r.licensePlate))
              for r in spark.read.parquet(f"{folder}/car_files.parquet").collect() if r._id is not None]
    want = _components(pairs)
    got = {r.id: (r.group_id, r.group_size) for r in collection.vehicle_identity_groups(spark, folder).collect()}
    assert got == want
