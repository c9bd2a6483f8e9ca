"""Collection writes, and plan shape: no Python evaluation and no all-pairs joins."""

import contextlib
import io
import re
from collections import Counter

import pytest

from ferry.endpoints import collection_files
from ferry.plans import collection, feeds, jobs, keylists, text, topic
from ferry.sources import read_collection


def test_records_get_new_unique_object_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = collection.records_to_collection(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/car_docs.parquet").collect()
    assert Counter((r.licensePlate, r.make, r.model, r.year) for r in got) == \
        Counter((d.licensePlate, d.make, d.model, d.year) for d in docs)
    ids = [r._id for r in got]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{24}", i) for i in ids)


def test_csv_rows_load_as_keyed_documents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    got = feeds.csv_to_collection(spark, folder)
    assert [f.simpleString() for f in got.schema.fields][0] == "_id:struct<oid:string>"
    rows = spark.read.parquet(f"{folder}/car_files.parquet").collect()
    assert Counter((r._id.oid, r.licensePlate, r.make, r.model, r.year) for r in got.collect()) == \
        Counter((r._id, r.licensePlate, r.make, r.model, r.year) for r in rows)
    target = collection_files(str(tmp_path / "coll"))
    source = spark.read.parquet(f"{folder}/car_files.parquet")
    for _ in range(2):
        jobs.csv_to_collection(spark, source, target, mode="upsert")
    stored = read_collection(spark, target)
    assert stored.count() == stored.select("_id.oid").distinct().count()
    assert stored.select("_id.oid").distinct().count() == source.select("_id").distinct().count()


REPORTS = [keylists.keys_left_outer_join, keylists.reconcile_both_directions, keylists.key_list_profile,
           feeds.rows_in_every_file, feeds.feed_file_profile, feeds.feed_collection_diff,
           collection.content_duplicate_docs, collection.sample_records_by_make,
           topic.latest_record_per_key, topic.late_messages, topic.hot_message_keys,
           topic.payload_schema_drift, topic.topic_collection_drift, text.word_count_table, text.top_words]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_plan_has_no_python_or_all_pairs(spark, data_dir, query):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        query(spark, f"{data_dir}/sf0.01").explain()
    plan = buf.getvalue()
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert bad not in plan, f"{bad} in plan"
