"""Small hand-made cases for the behaviours that are easy to get wrong."""

import json

import pytest
from pyspark.sql import functions as F

from ferry.functions import record_json, space_tokens, wrap_object_id
from ferry.operators import reconcile, records, words
from ferry.sinks import csv_write
from ferry.sources import LOSSLESS_CSV_READ, csv_scan, csv_scan_dir

COLS = ["_id", "make"]


def _feeds(spark):
    # Made-up feed rows: A once in each file, B three times in one file, C in each file plus a
    # repeat, D once.
    rows = [("f1", "A", "x"), ("f2", "A", "x"), ("f3", "A", "x"),
            ("f1", "B", "x"), ("f1", "B", "x"), ("f1", "B", "x"),
            ("f1", "C", None), ("f2", "C", None), ("f3", "C", None), ("f3", "C", None),
            ("f2", "D", "x")]
    return spark.createDataFrame(rows, "file string, _id string, make string")


def test_exactly_three_counts_repeats_inside_a_file(spark):
    df = _feeds(spark)
    assert {r._id for r in records.rows_with_count(df, COLS, 3).collect()} == {"A", "B"}
    assert {r._id for r in records.rows_without_count(df, COLS, 3).collect()} == {"C", "D"}
    assert {r._id for r in records.rows_in_every_file(df, COLS, "file").collect()} == {"A", "C"}
    routes = {r._id: r.route for r in records.route_by_count(df, COLS, 3).collect()}
    assert routes == {"A": "common", "B": "common", "C": "other", "D": "other"}


def _keys_and_docs(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "_id string")
    docs = spark.createDataFrame([(("a",), "P1", "M", "m", 2020), (("b",), "P2", None, "m", 2021)],
                                 "_id struct<oid:string>, licensePlate string, make string, model string, year int")
    return keys, docs


def test_keys_route_both_directions(spark):
    keys, docs = _keys_and_docs(spark)
    routed = sorted((r.route, r.key_id or "") for r in reconcile.route_keys(keys, docs).collect())
    assert routed == [("matched", "a"), ("matched", "a"), ("missing", ""), ("missing", "x")]
    by_doc = sorted((r.route, r.oid) for r in reconcile.route_documents(keys, docs).collect())
    assert by_doc == [("matched", "a"), ("matched", "a"), ("unlisted", "b")]
    both = sorted(tuple(r) for r in reconcile.both_directions(keys, docs).collect())
    assert both == [("a", "matched", 2), ("b", "unlisted", 0), ("x", "missing", 1)]


def test_messages_leave_out_null_fields(spark):
    keys, docs = _keys_and_docs(spark)
    values = {r.oid: r.value for r in reconcile.route_documents(keys, docs).collect()}
    assert values["b"] == '{"_id":{"oid":"b"},"licensePlate":"P2","model":"m","year":2021}'
    assert json.loads(values["a"])["year"] == 2020


def test_wrapped_null_id_is_a_struct_with_null_oid(spark):
    df = spark.createDataFrame([(None,)], "_id string").select(wrap_object_id("_id").alias("w"))
    row = df.select(F.col("w").isNull().alias("struct_null"), F.col("w.oid").alias("oid"),
                    record_json("w").alias("j")).first()
    assert (row.struct_null, row.oid, row.j) == (False, None, '{"w":{}}')


def test_tokens_split_on_single_spaces(spark):
    lines = spark.createDataFrame([("a  b ",), ("",), ("A\tb a,",)], "value string")
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"": 3, "a": 1, "b": 1, "A\tb": 1, "a,": 1}
    n = lines.select(F.size(space_tokens("value")).alias("n")).collect()
    assert [r.n for r in n] == [4, 1, 2]


def test_folded_words(spark):
    lines = spark.createDataFrame([("Hello\t WORLD  hello\f",), ("   ",)], "value string")
    got = {r.word: r["count"] for r in words.word_count(lines, folded=True).collect()}
    assert got == {"hello": 2, "world": 1}


def test_ids_keep_leading_zeros_unless_inferred(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("_id\n000000000000000000000012\n")
    assert csv_scan(spark, str(path)).first()._id == "000000000000000000000012"
    assert csv_scan(spark, str(path), infer=True).first()._id == 12


def test_directory_is_combined_by_position(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "d" / "two.csv").write_text("b,a\n3,4\n")
    df = csv_scan_dir(spark, str(tmp_path / "d"), file_column="file")
    assert sorted((r.a, r.b, r.file) for r in df.collect()) == [("1", "2", "one.csv"), ("3", "4", "two.csv")]


def test_lossless_csv_round_trip(spark, tmp_path):
    # Made-up awkward values: null, empty, padded, quoted, comma, line break, accents.
    values = [(None,), ("",), ("  pad  ",), ('say "hi"',), ("a,b",), ("two\nlines",), ("Xíody",), ("\t",)]
    df = spark.createDataFrame(values, "v string")
    out = str(tmp_path / "out")
    csv_write(df, out)
    back = csv_scan(spark, out, schema="v string", **LOSSLESS_CSV_READ).collect()
    assert sorted(back, key=repr) == sorted(df.collect(), key=repr)
    with pytest.raises(Exception):
        csv_write(df, out)
    csv_write(df.limit(0), str(tmp_path / "empty"))
    assert csv_scan(spark, str(tmp_path / "empty"), schema="v string", **LOSSLESS_CSV_READ).count() == 0


def test_overwrite_replaces_folder(spark, tmp_path):
    out = str(tmp_path / "out")
    csv_write(spark.createDataFrame([("old",)], "v string"), out)
    csv_write(spark.createDataFrame([("new",)], "v string"), out, mode="overwrite")
    assert [r.v for r in csv_scan(spark, out, **LOSSLESS_CSV_READ).collect()] == ["new"]


def test_normalized_keys_route_padded_and_upper_case(spark):
    keys = spark.createDataFrame([(" 5C2DF9966D00009503000000\t",), ("5c2df9966d00009503000000",),
                                  ("zz",), (None,), ("5c2df9966d00009503000001",)], "_id string")
    docs = spark.createDataFrame([(("5c2df9966d00009503000000",),)], "_id struct<oid:string>")
    for c in ["licensePlate", "make", "model"]:
        docs = docs.withColumn(c, F.lit(None).cast("string"))
    docs = docs.withColumn("year", F.lit(None).cast("int"))
    got = [r.route for r in reconcile.normalized_routes(keys, docs).collect()]
    assert sorted(got) == ["invalid", "invalid", "matched", "matched", "missing"]


def test_coalesced_and_persisted_writes(spark, tmp_path):
    import glob

    from ferry.sinks import persisted

    df = spark.range(100).selectExpr("CAST(id AS STRING) AS v").repartition(4)
    with persisted(df) as kept:
        csv_write(kept, str(tmp_path / "one"), files=1, shuffle=False)
        csv_write(kept, str(tmp_path / "two"), files=2)
    assert len(glob.glob(str(tmp_path / "one" / "part-*"))) == 1
    assert len(glob.glob(str(tmp_path / "two" / "part-*"))) == 2
    assert csv_scan(spark, str(tmp_path / "one")).count() == 100


def test_repeated_keys_come_back_as_often_as_listed(spark):
    from collections import Counter

    from ferry.operators.repeats import count_repeats, give_back_repeats

    rows = [("hot", 1)] * 95 + [(None, None)] * 31 + [("", 0), ("once", 2)]
    df = spark.createDataFrame(rows, "key string, n int")
    assert Counter(map(tuple, give_back_repeats(count_repeats(df), chunk=10).collect())) == Counter(rows)


def test_plain_text_and_number_ids(spark):
    keys = spark.createDataFrame([("007",), (" 7 ",), ("7.0",), (None,), ("7",), ("7",), ("99999999999999999999",)], "_id string")
    text = spark.createDataFrame([("7", "Fiat"), ("8", None)], "_id string, make string")
    number = spark.createDataFrame([(7, "Fiat"), (8, None)], "_id int, make string")
    by_text = reconcile.route_keys(keys, text, fields=["make"]).where("route = 'matched'").collect()
    assert [(r.key_id, r.value) for r in by_text] == [("7", '{"_id":"7","make":"Fiat"}')] * 2
    by_number = reconcile.route_keys(keys, number, fields=["make"]).collect()
    assert len(by_number) == 7
    assert sorted((r.key_id, r.value) for r in by_number if r.route == "matched") == [
        (key, '{"_id":7,"make":"Fiat"}') for key in (" 7 ", "007", "7", "7")]


def test_key_lookups_read_each_input_once(spark, data_dir):
    keys = spark.read.parquet(f"{data_dir}/sf0.01/lookup_keys.parquet")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/car_docs.parquet")
    for op in (reconcile.route_keys, reconcile.route_documents, reconcile.keys_left_outer):
        plan = op(keys, docs)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 2
