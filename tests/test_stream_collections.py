"""Streams that update a stored collection, over restarts and in any order of arrival, against plain loops."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ferry.endpoints import collection_files, topic_files
from ferry.operators.collection import document_changes
from ferry.operators.common import RECORD_COLUMNS
from ferry.plans.tables import docs, feed_rows, topic_messages
from ferry.plans.topic import upsert_topic_into_collection
from ferry.sinks import csv_write, replace_collection
from ferry.sources import LOSSLESS_CSV_READ, read_collection
from ferry.streaming.batches import run_until_idle
from ferry.streaming.feeds import feeds_into_collection
from ferry.streaming.topic import topic_to_collection


def plain_settlement(start, rows):
    """The agreed collection by a loop over all rows."""
    votes = defaultdict(lambda: defaultdict(Counter))
    bad = 0
    for row in rows:
        year = row.year and row.year.strip(" ")
        digits = year and year.lstrip("+-") if year and year[0] in "+-" and year[1:2].isdigit() else year
        readable = row.year is None or (digits.isascii() and digits.isdigit() and -2**31 <= int(year) < 2**31)
        if row._id is None or len(row._id) != 24 or set(row._id) - set("0123456789abcdefABCDEF") or not readable:
            bad += 1
            continue
        fields = votes[row._id.lower()]
        for name, value in zip(RECORD_COLUMNS[1:], [row.licensePlate, row.make, row.model, row.year and int(year)]):
            if value is not None:
                fields[name][value] += 1
    result = {}
    for oid in start.keys() | votes.keys():
        own = start.get(oid)
        new = tuple(min(votes[oid][name], key=lambda v: (-votes[oid][name][v], v)) if oid in votes and votes[oid][name]
                    else own and own[at] for at, name in enumerate(RECORD_COLUMNS[1:]))
        result[oid] = (*new, "inserted" if own is None else "unchanged" if new == own else "updated")
    return result, bad


@pytest.mark.parametrize("seed,scale", [(1, "odd"), (2, "odd"), (3, "sf0.001")])
def test_feeds_settle_into_the_collection(spark, data_dir, tmp_path, seed, scale):
    feed, start = feed_rows(spark, f"{data_dir}/{scale}"), docs(spark, f"{data_dir}/{scale}")
    store = collection_files(str(tmp_path / "collection"))
    names = [row.source_file for row in feed.select("source_file").distinct().collect()]
    random.Random(seed).shuffle(names)
    for part in (names[::2], names[1::2], []):
        csv_write(feed.where(F.col("source_file").isin(part)).select(*RECORD_COLUMNS), str(tmp_path / "feeds"), mode="append")
        for query in feeds_into_collection(
                spark, str(tmp_path / "feeds"), ", ".join(f"{c} string" for c in RECORD_COLUMNS), start, store,
                str(tmp_path / "votes"), str(tmp_path / "topic"), str(tmp_path / "quarantine"), str(tmp_path / "state"),
                csv_options=LOSSLESS_CSV_READ):
            run_until_idle(query)
    got = {row.oid: tuple(row)[1:] for row in document_changes(start, read_collection(spark, store)).collect()}
    expected, bad = plain_settlement({row[0].oid: tuple(row)[1:] for row in start.select(*RECORD_COLUMNS).collect()}, feed.collect())
    assert got == expected
    assert spark.read.parquet(str(tmp_path / "quarantine")).where("reason in ('bad_id', 'bad_year')").count() == bad > 0

    # the newest message of each published vehicle is its stored document, and no other was published
    newest = {}
    for row in sorted(spark.read.parquet(str(tmp_path / "topic")).collect(), key=lambda row: row.batch_id):
        newest[row.key] = json.loads(row.value)
    changed = {oid for oid, row in got.items() if row[-1] != "unchanged"}
    assert changed <= newest.keys()
    for oid, message in newest.items():
        assert (message["_id"]["oid"], *[message.get(c) for c in RECORD_COLUMNS[1:]]) == (oid, *got[oid][:-1])


def test_topic_updates_reach_the_stored_collection(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    messages, start = topic_messages(spark, folder), docs(spark, folder)
    store = collection_files(str(tmp_path / "collection"))
    for part in (0, 1):
        messages.where(F.col("offset") % 2 == part).write.mode("append").parquet(str(tmp_path / "topic"))
        for query in topic_to_collection(spark, topic_files(str(tmp_path / "topic")), start, store,
                                         str(tmp_path / "quarantine"), str(tmp_path / "state")):
            run_until_idle(query)
    got = Counter((row._id.oid, *tuple(row)[1:]) for row in read_collection(spark, store).collect())
    assert got == Counter(map(tuple, upsert_topic_into_collection(spark, folder).collect()))
    unreadable = {row.status for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert unreadable <= {"bad_json", "bad_utf8"}


def test_a_failed_update_leaves_the_stored_documents(spark, tmp_path):
    store = collection_files(str(tmp_path / "cars"))
    old = spark.range(50).select("id", F.lit("old").alias("make"))
    replace_collection(old, store)
    with pytest.raises(Exception, match="made to fail"):
        replace_collection(read_collection(spark, store).repartition(4).withColumn(
            "make", F.when(F.col("id") < 49, "new").otherwise(F.raise_error(F.lit("made to fail")))), store)
    assert {row.make for row in read_collection(spark, store).collect()} == {"old"}
    replace_collection(read_collection(spark, store).where("id < 10"), store)
    assert read_collection(spark, store).count() == 10
    with pytest.raises(AnalysisException):
        read_collection(spark, collection_files(str(tmp_path / "nothing")))
