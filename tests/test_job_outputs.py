"""What jobs write is read back: topics, CSV folders, error collections; and ids of every kind."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.endpoints import collection_files, topic_files
from ferry.functions import new_object_id
from ferry.operators import reconcile
from ferry.operators.common import RECORD_COLUMNS
from ferry.plans import jobs
from ferry.plans.tables import docs, feed_rows, key_rows
from ferry.sources import LOSSLESS_CSV_READ, csv_scan, read_collection

FEED = ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "csv"), topic_files(str(tmp_path / "topic")), collection_files(str(tmp_path / "errors"))


def published(spark, topic):
    return bag(spark.read.parquet(topic.path).select("value"))


def test_missing_keys_and_found_documents_are_written(spark, data_dir, out):
    path, topic, _ = out
    routed = jobs.reconcile_missing_keys(spark, key_rows(spark, f"{data_dir}/odd"), docs(spark, f"{data_dir}/odd"), topic, path)
    assert published(spark, topic) == bag(routed.where("route = 'matched'").select("value"))
    assert bag(csv_scan(spark, path, schema="_id string", **LOSSLESS_CSV_READ)) == \
        bag(routed.where("route = 'missing'").select("key_id"))
    assert routed.where("route = 'missing' and key_id is null").count() > 0


def test_unlisted_documents_are_stored_whole(spark, data_dir, out):
    _, topic, errors = out
    stored = docs(spark, f"{data_dir}/odd").withColumn("note", F.lit("kept"))
    routed = jobs.reconcile_unlisted_records(spark, key_rows(spark, f"{data_dir}/odd"), stored, topic, errors)
    unlisted = {row.oid for row in routed.where("route = 'unlisted'").collect()}
    assert bag(read_collection(spark, errors)) == bag(stored.where(F.col("_id.oid").isin(unlisted))) and unlisted
    assert published(spark, topic) == bag(routed.where("route = 'matched'").select("value"))


@pytest.mark.parametrize("job,route,sent", [(jobs.publish_common_rows, None, None), (jobs.route_common_rows, "common", "other")])
def test_common_rows_are_written(spark, data_dir, out, job, route, sent):
    path, topic, _ = out
    result = job(spark, feed_rows(spark, f"{data_dir}/sf0.001").select(*RECORD_COLUMNS), topic, path)
    common = result.where(F.col("route") == route) if route else result
    assert bag(csv_scan(spark, path, schema=FEED, **LOSSLESS_CSV_READ)) == bag(common.select(*RECORD_COLUMNS)) != Counter()
    assert published(spark, topic) == bag((result.where(F.col("route") == sent) if sent else result).select("value"))


def test_odd_texts_survive_csv_folders(spark, tmp_path):
    # made-up values that look like markers
    texts = [None, "", "\\N", "\\\\N", "\\", "\\\\", " x ", 'a"b', "a,b\nc", "N"]
    rows = spark.createDataFrame([(f"{n:024x}", text, other, "m", n) for n, text in enumerate(texts) for other in texts],
                                 "_id string, licensePlate string, make string, model string, year int")
    for by in (None, ["make"]):
        path = str(tmp_path / f"csv-{bool(by)}")
        jobs.collection_to_csv(spark, rows, path, partition_by=by)
        back = csv_scan(spark, path, schema="_id string, licensePlate string, " + ("model string, year int, make string" if by else
                        "make string, model string, year int"), **LOSSLESS_CSV_READ)
        assert bag(back.select(*rows.columns)) == bag(rows)


@pytest.mark.parametrize("kind,ids", [("struct<oid:string>", [("7",), ("8",)]), ("string", ["7", "8"]), ("long", [7, 8])])
def test_all_reports_read_ids_alike(spark, kind, ids):
    stored = spark.createDataFrame([(i, "P", "m", "x", 2000) for i in ids],
                                   f"_id {kind}, licensePlate string, make string, model string, year int")
    keys = spark.createDataFrame([("7", "a"), ("007", "a"), ("junk", "b"), (None, "b"), ("7", "b")], "_id string, list_file string")
    number = kind == "long"
    named = {"7", "007"} if number else {"7"}
    found = 3 if number else 2
    assert {r.key_id for r in reconcile.route_keys(keys, stored).where("route = 'matched'").collect()} == named
    assert {r.id for r in reconcile.both_directions(keys, stored).where("status = 'matched'").collect()} == named
    assert [r.oid for r in reconcile.documents_named(keys, stored).collect()] == ["7"]
    assert sum(r.matched_rows for r in reconcile.key_list_profile(keys, stored).collect()) == found
    assert [tuple(r)[1:] for r in reconcile.listed_per_make(stored, keys).collect()] == [(2, 1, 1)]
    assert sum(r.matched for r in reconcile.routes_per_list(keys, stored).where("scope = 'list'").collect()) == found
    if kind != "struct<oid:string>":
        assert reconcile.normalized_routes(keys, stored).where("route = 'matched'").count() == found


def test_two_runs_give_different_ids(spark):
    first, second = (spark.range(0, 500, 1, 5).select(new_object_id().alias("id")) for _ in range(2))
    assert first.union(second).distinct().count() == 1000
