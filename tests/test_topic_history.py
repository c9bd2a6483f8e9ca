"""Plate histories, skipped offsets, schema checks and topic repairs against plain loops over all messages."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ferry.endpoints import topic_files
from ferry.operators import messages
from ferry.operators.common import flat_documents
from ferry.operators.sqlview import query_table
from ferry.plans import feeds, topic
from ferry.plans.tables import consumer_log, docs, topic_messages, transfer_messages
from tests.reference_parse import parse

SCALES = ["odd", "sf0.001"]


def plain_history(rows):
    plates = defaultdict(list)
    for row in rows:
        status, oid, plate, make, model, year = parse(row.value)
        plate = re.sub("[a-z]", lambda c: c[0].upper(), (plate or "").strip(" \t\r\n"))
        if status == "ok" and plate:
            plates[plate].append((row.timestamp, row.topic, row.partition, row.offset, (oid, make, model, year)))
    changes = Counter()
    for plate, seen in plates.items():
        before = None
        for *place, state in sorted(seen, key=lambda row: row[:4]):
            names = [] if before is None else [n for n, a, b in zip(messages.PLATE_FIELDS, state, before) if a != b]
            if before is None or names:
                changes[(plate, *place, *state, tuple(names))] += 1
            before = state
    return changes


@pytest.mark.parametrize("scale", SCALES)
def test_plate_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    tables = [topic_messages(spark, folder), transfer_messages(spark, folder)]
    expected = plain_history([row for table in tables for row in table.collect()])
    got = topic.plate_history(spark, folder).collect()
    assert Counter((*row[:-1], tuple(row.changed_fields)) for row in got) == expected


def test_history_of_one_plate_over_many_blocks(spark):
    # a made-up plate that passes between three vehicles, several messages a second, in blocks of one second
    start = dt.datetime(2026, 3, 1)
    rows = [("ok", " ab 1\t" if n % 3 else "AB 1", start + dt.timedelta(milliseconds=(n * 377) % 60_000), "t", n % 2, n,
             f"v{n // 7 % 3}", None if n % 11 == 0 else "m", "x", 2000) for n in range(400)]
    table = spark.createDataFrame(rows, "status string, licensePlate string, timestamp timestamp, topic string, partition int, "
                                        "offset long, oid string, make string, model string, year int")
    expected, before = [], None
    for row in sorted(rows, key=lambda row: (row[2], row[3], row[4], row[5])):
        if row[6:] != before:
            expected.append(row[5])
        before = row[6:]
    for seconds in (1, 3600):
        got = messages.plate_changes(table, seconds).orderBy("timestamp", "topic", "partition", "offset").collect()
        assert [row.offset for row in got] == expected


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_skipped_offsets_in_blocks(spark, data_dir, block):
    log = consumer_log(spark, f"{data_dir}/odd")
    read = defaultdict(set)
    for row in log.collect():
        read[row.topic, row.partition].add(row.offset)
    missing = {(*place, n) for place, offsets in read.items() for n in range(min(offsets), max(offsets)) if n not in offsets}
    ranges = messages.offset_gaps(log, block).collect()
    assert Counter((r.topic, r.partition, n) for r in ranges for n in range(r.first_offset, r.last_offset + 1)) == Counter(missing)
    assert all(edge in read[r.topic, r.partition] for r in ranges for edge in (r.first_offset - 1, r.last_offset + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_senders_against_their_schema(spark, data_dir, scale):
    import json

    folder = f"{data_dir}/{scale}"
    values = {(row.topic, row.partition, row.offset): row.value for row in topic_messages(spark, folder).collect()}
    headers = {(r.topic, r.partition, r.offset, r.producer_id, r.schema_version) for r in consumer_log(spark, folder).collect()}
    expected = defaultdict(Counter)
    for *place, sender, version in headers:
        if tuple(place) not in values:
            continue
        value = values[tuple(place)]
        status = parse(value)[0]
        kind = {"deleted": "deleted", "bad_utf8": "unreadable", "bad_json": "unreadable"}.get(status)
        if kind is None:
            record = json.loads(bytes(value))
            id_type, year_type = {"1": (str, str), "2": (dict, (int, float))}.get(version, ((), ()))
            year = record.get("year")
            kind = "fitting" if isinstance(record["_id"], id_type) and (year is None or isinstance(year, year_type)) else "breaking"
        expected[sender, version][kind] += 1
    got = topic.producer_schema_check(spark, folder).collect()
    assert {(row.producer_id, row.schema_version): tuple(row[3:]) for row in got} == {
        sender: tuple(kinds[k] for k in ("deleted", "unreadable", "fitting", "breaking")) for sender, kinds in expected.items()}
    assert all(row.messages == sum(row[3:]) for row in got)


@pytest.mark.parametrize("scale", SCALES)
def test_a_repaired_topic_yields_the_collection(spark, data_dir, tmp_path, scale):
    folder = f"{data_dir}/{scale}"
    # without some of the documents, so that the topic has records to take back
    rows, stored = topic_messages(spark, folder), docs(spark, folder).where(F.crc32("_id.oid") % 5 > 0)
    sent = topic.resync_topic(rows, stored, topic_files(str(tmp_path / "topic")))
    assert {row.reason for row in sent.collect()} >= {"new", "changed", "removed"}
    arrived = spark.read.parquet(str(tmp_path / "topic"))
    assert arrived.count() == sent.count() == sent.select("key_text").distinct().count()
    repaired = rows.unionByName(arrived.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit("repair").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(dt.datetime(2030, 1, 1)).alias("timestamp"),
        F.lit(0).alias("timestampType")))
    assert topic.resync_topic(repaired, stored, topic_files(str(tmp_path / "second"))).count() == 0
    winners = messages.winning_changes(messages.upsert_candidates(messages.parse_messages(repaired).drop("__doc")).where("candidate"))
    flat = flat_documents(stored)
    rebuilt = messages.apply_changes(flat.limit(0), winners)
    assert Counter(map(tuple, rebuilt.collect())) == Counter(map(tuple, flat.collect()))


def test_questions_as_sql_text(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/car_files.parquet")
    assert feeds.query_feeds(spark, folder, "WITH f AS (SELECT * FROM feeds) SELECT count(*) AS n FROM f").first().n == rows.count()
    for wrong in ("SELECT nothing FROM feeds", "SELEC 1", "SELECT 1 / 0 FROM feeds"):
        with pytest.raises(Exception):
            feeds.query_feeds(spark, folder, wrong).collect()
    assert not spark.catalog.tableExists("feeds")
    rows.limit(1).createTempView("mine")
    with pytest.raises(AnalysisException):
        query_table(rows, "mine", "SELECT * FROM mine")
    assert spark.table("mine").count() == 1
    spark.catalog.dropTempView("mine")
