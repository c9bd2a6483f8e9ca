"""Topic parsing, compaction and merging, checked against plain-Python versions."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ferry.operators import messages
from ferry.plans import topic
from ferry.plans.tables import topic_messages
from ferry.sources.topic import TOPIC_SCHEMA
from tests.reference_parse import parse


def _msgs(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    full = [(k, v, t, p, o, ts + dt.timedelta(seconds=s), 0) for (k, v, t, p, o, s) in rows]
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def test_parse_hand_made_payloads(spark):
    # Made-up payloads covering each status and field type.
    values = [
        b'{"_id":"a1","licensePlate":"P 1","make":{"x":[1,2]},"model":null,"year":"2019","note":"n"}',
        b'{"_id":{"oid":"b2"},"year":2019}',
        b'{"_id":{"oid":5}}',
        b'{"_id":"c3","year":2019.0}',
        b'{"_id":"c4","year":99999999999}',
        b'{"_id":"c5","year":" 2019"}',
        b'{"_id":"c6","make":12}',
        b'{"_id":"x"',
        b"\xff\xfe",
        b"[1]",
        None,
    ]
    df = _msgs(spark, [(b"k", v, "t", 0, i, i) for i, v in enumerate(values)])
    got = messages.parse_messages(df).orderBy("offset").select(
        "status", "oid", "licensePlate", "make", "model", "year").collect()
    assert [tuple(r) for r in got] == [parse(v) for v in values]


def test_parse_matches_python_on_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{folder}/topic_messages.parquet")
    want = Counter((r.topic, r.partition, r.offset) + parse(r.value) for r in raw.collect())
    got = topic.parse_topic_messages(spark, folder)
    have = Counter((r.topic, r.partition, r.offset, r.status, r.oid, r.licensePlate, r.make, r.model, r.year)
                   for r in got.collect())
    assert have == want


def _python_winners(rows):
    """Per key the newest candidate message (timestamp, partition, offset)."""
    best = {}
    for r in rows:
        if r.key is None:
            continue
        key = bytes(r.key).decode("utf-8")
        status, oid, *fields = parse(r.value)
        if not (status == "deleted" or (status == "ok" and oid == key)):
            continue
        order = (r.timestamp, r.partition, r.offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, status, tuple(fields))
    return best


def test_upsert_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{folder}/topic_messages.parquet").collect()
    docs = {r._id.oid: (r.licensePlate, r.make, r.model, r.year)
            for r in spark.read.parquet(f"{folder}/car_docs.parquet").collect()}
    for key, (_, status, fields) in _python_winners(raw).items():
        if status == "deleted":
            docs.pop(key, None)
        else:
            docs[key] = fields
    got = topic.upsert_topic_into_collection(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter((k,) + v for k, v in docs.items())


def test_drift_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{folder}/topic_messages.parquet").collect()
    docs = {r._id.oid: (r.licensePlate, r.make, r.model, r.year)
            for r in spark.read.parquet(f"{folder}/car_docs.parquet").collect()}
    latest = {}
    for r in raw:
        if r.key is None:
            continue
        key = bytes(r.key).decode("utf-8")
        status, oid, *fields = parse(r.value)
        if status == "ok" and oid == key:
            order = (r.timestamp, r.partition, r.offset)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, tuple(fields))
    names = ["licensePlate", "make", "model", "year"]
    want = Counter()
    for key, (_, fields) in latest.items():
        if key not in docs:
            want[(key, "no_doc", None)] += 1
            continue
        diff = tuple(n for n, a, b in zip(names, fields, docs[key]) if a != b)
        want[(key, "same" if not diff else "changed", diff)] += 1
    got = topic.topic_collection_drift(spark, folder).collect()
    have = Counter((r.oid, r.status, None if r.changed_fields is None else tuple(r.changed_fields)) for r in got)
    assert have == want


def test_payload_shapes_count_every_message(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = topic.payload_schema_drift(spark, folder).collect()
    raw = spark.read.parquet(f"{folder}/topic_messages.parquet")
    per_topic = {r.topic: r["count"] for r in raw.groupBy("topic").count().collect()}
    ok = Counter(r.topic for r in raw.collect() if parse(r.value)[0] == "ok")
    for r in got:
        assert r.messages == per_topic[r.topic]
        assert r.ok == ok[r.topic]
        assert r.flat_id + r.nested_id == r.ok
        assert r.year_number + r.year_string + r.year_missing <= r.ok


def test_late_messages_with_small_blocks(spark, data_dir):
    """Splitting partitions into tiny offset blocks must not change the result."""
    raw = spark.read.parquet(f"{data_dir}/sf0.01/topic_messages.parquet")
    whole = Counter(tuple(r) for r in messages.late_messages(raw).collect())
    blocked = Counter(tuple(r) for r in messages.late_messages(raw, block=7).collect())
    assert whole == blocked and whole


def test_latest_per_key_prefers_newest_timestamp(spark):
    # Made-up messages: a later offset with an older timestamp must not win.
    df = _msgs(spark, [(b"k", b"new", "t", 0, 0, 100), (b"k", b"old", "t", 0, 1, 50),
                       (b"d", b"x", "t", 0, 2, 1), (b"d", None, "t", 1, 0, 2), (None, b"n", "t", 0, 3, 9)])
    got = {r.key_text: r.value for r in messages.latest_per_key(df).collect()}
    assert got == {"k": b"new"}


def test_first_copies_groups_null_keys(spark):
    # Made-up redeliveries, including a null key and a null value.
    df = _msgs(spark, [(None, b"v", "t", 0, 0, 5), (None, b"v", "t", 1, 0, 1),
                       (b"k", None, "t", 0, 1, 2), (b"k", None, "t", 0, 2, 2)])
    got = sorted((r.partition, r.offset, r.copies) for r in messages.first_copies(df).collect())
    assert got == [(0, 1, 2), (1, 0, 2)]


def test_hot_keys_share_counts_null_keys(spark):
    df = _msgs(spark, [(b"a", b"1", "t", 0, 0, 0), (b"a", b"1", "u", 0, 0, 0), (None, b"1", "t", 0, 1, 0),
                       (b"b", b"1", "t", 0, 2, 0)])
    got = [tuple(r) for r in messages.hot_keys(df, 10).collect()]
    assert got == [(1, "a", 2, 0.5), (2, "b", 1, 0.25)]


def test_hour_start_ignores_session_zone(spark):
    df = _msgs(spark, [(b"a", b"1", "t", 0, 0, 3599), (b"a", b"1", "t", 0, 1, 3600)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = messages.counts_by_hour(df).select(F.unix_seconds("hour_start").alias("s"), "messages").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(tuple(r) for r in rows) == [(base, 1), (base + 3600, 1)]


def test_payloads_with_trailing_text_and_nested_fields(spark):
    """Payloads made up for this test."""
    from ferry.operators.messages import parse_messages

    texts = ['{"_id":"a"}', ' {"_id":"a"} ', '{"_id":"a"} {"_id":"b"}', '{"_id":"a"}xyz', '{"_id":"a"},"x":1',
             '{"_id":"a","make":{"z":1,"a":2},"model":[1.0]}', '{"_id":"a","make":null,"model":7}']
    df = spark.createDataFrame([(i, None, bytearray(t, "utf-8")) for i, t in enumerate(texts)], "i int, key binary, value binary")
    rows = sorted(parse_messages(df).drop("__doc").collect(), key=lambda r: r.i)
    assert [r.status for r in rows] == ["ok", "ok", "bad_json", "bad_json", "bad_json", "ok", "ok"]
    assert (rows[5].make, rows[5].model) == ('{"z":1,"a":2}', "[1.0]")
    assert (rows[6].make, rows[6].model) == (None, "7")


def test_filters_on_parsed_messages_do_not_repeat_the_parsing(spark, data_dir, capsys):
    parsed = messages.parse_messages(topic_messages(spark, f"{data_dir}/odd"))
    for filtered in (parsed.where("status = 'ok'"), messages.upsert_candidates(parsed).where("candidate")):
        capsys.readouterr()
        filtered.explain("simple")
        assert capsys.readouterr().out.count("parseJson") == 1
