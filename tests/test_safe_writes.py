"""Jobs that write: nothing stored is lost, and a refused run publishes nothing."""

import pytest
from pyspark.errors import AnalysisException

from ferry.endpoints import collection_files, topic_files
from ferry.operators.identity import connected_ids
from ferry.plans import jobs
from ferry.sources import read_collection

COLS = ["_id", "licensePlate", "make", "model", "year"]
FIELDS = "_id string, licensePlate string, make string, model string, year string"


def test_upsert_keeps_untouched_documents(spark, tmp_path):
    store = collection_files(str(tmp_path / "cars"))
    old = spark.createDataFrame([(f"{i:024x}", "P", "m", "x", "2000") for i in range(5)], FIELDS)
    jobs.csv_to_collection(spark, old, store, mode="upsert")
    jobs.csv_to_collection(spark, spark.createDataFrame([(f"{3:024x}", "NEW", "m", "x", "2001")], FIELDS), store, mode="upsert")
    plates = {row["_id"].oid: row.licensePlate for row in read_collection(spark, store).collect()}
    assert plates == {f"{i:024x}": "NEW" if i == 3 else "P" for i in range(5)}


def test_upsert_into_another_shape_changes_nothing(spark, tmp_path):
    store = collection_files(str(tmp_path / "flat"))
    rows = spark.createDataFrame([(f"{i:024x}", "P", "m", "x", "2000") for i in range(5)], FIELDS)
    rows.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(AnalysisException):
        jobs.csv_to_collection(spark, rows.limit(1), store, mode="upsert")
    assert read_collection(spark, store).count() == 5


def test_second_publish_adds_no_message(spark, tmp_path):
    feeds = spark.createDataFrame([("a", "P", "m", "x", "2000")] * 3, FIELDS)
    topic = topic_files(str(tmp_path / "topic"))
    jobs.publish_common_rows(spark, feeds, topic, str(tmp_path / "out"))
    before = sorted(p.name for p in (tmp_path / "topic").iterdir())
    with pytest.raises(AnalysisException):
        jobs.publish_common_rows(spark, feeds, topic, str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "topic").iterdir()) == before


def test_long_chain_of_plates_is_one_group(spark):
    links = spark.createDataFrame([(f"{i + k:03d}", f"p{i}") for i in range(299) for k in (0, 1)], "id string, plate string")
    groups = connected_ids(links.select("id"), links).collect()
    assert {(row.group_id, row.group_size) for row in groups} == {("000", 300)} and len(groups) == 300
