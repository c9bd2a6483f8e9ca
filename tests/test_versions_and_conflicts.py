"""Record versions, stale copies, settled conflicts, merged documents and resumed runs against plain loops."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferry.endpoints import topic_files
from ferry.operators import history
from ferry.operators.common import VEHICLE_FIELDS, flat_documents
from ferry.operators.messages import parse_messages
from ferry.operators.trust import feed_claims, settle_claims
from ferry.plans import collection, jobs, topic
from ferry.plans.tables import consumer_log, docs, feed_rows, flat_docs, key_rows, topic_messages
from tests.reference_parse import parse

SCALES = ["odd", "sf0.001"]


def ranked_candidates(spark, folder):
    """Per key: (timestamp, partition, offset, topic) and the state left, in that order."""
    keys = defaultdict(list)
    for row in topic_messages(spark, folder).distinct().collect():
        status, oid, *fields = parse(row.value)
        key = None if row.key is None else bytes(row.key).decode()
        if key is not None and (status == "deleted" or (status == "ok" and oid == key)):
            state = tuple(fields) if status == "ok" else None
            keys[key].append((row.timestamp, row.partition, row.offset, row.topic, state))
    return {key: sorted(rows, key=lambda row: row[:4]) for key, rows in keys.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_record_versions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    stored = flat_docs(spark, folder)
    now = {row.oid: (None, tuple(row)[1:]) for row in stored.collect()}
    wanted = Counter()
    for key, rows in ranked_candidates(spark, folder).items():
        moments = {row[0]: row[4] for row in rows}
        for moment, state in sorted(moments.items()):
            since, old = now.get(key, (None, None))
            if state != old:
                if old is not None:
                    wanted[(key, *old, since, moment)] += 1
                now[key] = (moment, state)
    wanted.update((key, *state, since, None) for key, (since, state) in now.items() if state is not None)
    for block in (86_400, 30 * 86_400):
        found = history.record_versions(topic.record_changes(spark, folder), stored, block)
        assert Counter(map(tuple, found.collect())) == wanted
    current = found.where("valid_to is null").select("oid", *VEHICLE_FIELDS)
    assert Counter(map(tuple, current.collect())) == Counter(
        map(tuple, topic.upsert_topic_into_collection(spark, folder).collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_stale_copies(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    read = {}
    for row in consumer_log(spark, folder).collect():
        place = (row.topic, row.partition, row.offset)
        read[place] = max(row.read_at, read.get(place, row.read_at))
    wanted = set()
    for key, rows in ranked_candidates(spark, folder).items():
        seen = [(read[(t, p, o)], (ts, p, o, t), state) for ts, p, o, t, state in rows if (t, p, o) in read]
        held = max(seen, key=lambda row: row[:2]) if seen else (None, (None,) * 4, None)
        _, partition, offset, name, state = rows[-1]
        if held[2] != state:
            cause = "order" if (name, partition, offset) in read else "skipped"
            wanted.add((key, cause, held[1][3], held[1][1], held[1][2], name, partition, offset))
    found = [tuple(row) for row in topic.consumer_copy_audit(spark, folder).collect()]
    assert len(found) == len(wanted) and set(found) == wanted and wanted


def test_reading_in_order_leaves_no_stale_copies(spark, data_dir):
    candidates = topic.record_changes(spark, f"{data_dir}/sf0.001")
    # one moment of reading for all, so that the rank of the messages decides
    log = candidates.select("topic", "partition", "offset", F.timestamp_seconds(F.lit(0)).alias("read_at"))
    assert history.stale_copies(candidates, log).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_settled_conflicts(spark, data_dir, scale):
    rows = feed_rows(spark, f"{data_dir}/{scale}")
    items, files = defaultdict(lambda: defaultdict(set)), set()
    for row in rows.collect():
        for name in VEHICLE_FIELDS:
            if row._id is not None and row[name] is not None:
                key = "".join(c.lower() if c in "ABCDEF" else c for c in row._id)
                items[key, name][row[name]].add(row.source_file)
                files.add(row.source_file)
    trust = dict.fromkeys(files, 1.0)

    def supports(values):
        weights = {value: sum(trust[f] for f in claiming) for value, claiming in values.items()}
        return {value: weight / sum(weights.values()) for value, weight in weights.items()}

    for _ in range(10):
        means = defaultdict(list)
        for values in items.values():
            if len(set().union(*values.values())) > 1:
                for value, share in supports(values).items():
                    for file in values[value]:
                        means[file].append(share)
        trust = {file: sum(means[file]) / len(means[file]) if means[file] else 1.0 for file in files}
    wanted = {}
    for key, values in items.items():
        if len(values) > 1:
            shares = supports(values)
            value = min(v for v, share in shares.items() if share > max(shares.values()) - 1e-9)
            wanted[key] = (value, shares[value], len(values) - 1)
    settled, final = settle_claims(feed_claims(rows.union(rows)))
    found = {(row.id, row.field): (row.value, row.support, row.rivals) for row in settled.collect()}
    assert found.keys() == wanted.keys() and wanted
    for key, (value, support, rivals) in found.items():
        assert (value, rivals) == (wanted[key][0], wanted[key][2]) and support == pytest.approx(wanted[key][1], abs=1e-9)
    assert {row.file: row.trust for row in final.collect()} == pytest.approx(trust, abs=1e-9)


def tidy(value):
    text = "" if value is None else str(value).strip(" \t\r\n")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text) or None


@pytest.mark.parametrize("scale", SCALES)
def test_merged_documents(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    plates, wanted = defaultdict(list), {}
    for row in sorted(flat_docs(spark, folder).collect(), key=lambda row: row.oid):
        plates[tidy(row.licensePlate) or (row.oid,)].append(row)
    keys = Counter(row._id for row in key_rows(spark, folder).collect())
    for members in plates.values():
        one = all(len({tidy(row[name]) for row in members} - {None}) < 2 for name in VEHICLE_FIELDS[1:])
        for group in [members] if one else [[row] for row in members]:
            fields = [next((row[c] for row in group if tidy(row[c]) is not None), None) for c in VEHICLE_FIELDS]
            ids = [row.oid for row in group]
            wanted[ids[0]] = (*(fields if len(group) > 1 else tuple(group[0])[1:]), ids[1:], sum(keys[i] for i in ids))
    found = collection.merge_duplicate_documents(spark, folder).collect()
    assert len(found) == len(wanted) and {row.oid: tuple(row)[1:] for row in found} == wanted
    assert any(row.merged_oids for row in found)


@pytest.mark.parametrize("scale", SCALES)
def test_a_resumed_run_publishes_what_is_left_and_then_nothing(spark, data_dir, tmp_path, scale):
    folder = f"{data_dir}/{scale}"
    matches = topic_messages(spark, folder).where("topic = 'vehicle.matches'")
    published = Counter(tuple(fields) for status, *fields in (parse(row.value) for row in matches.collect()) if status == "ok")
    keys = Counter(row._id for row in key_rows(spark, folder).collect())
    wanted = {row.oid: (keys[row.oid], published[tuple(row)], max(0, keys[row.oid] - published[tuple(row)]))
              for row in flat_documents(docs(spark, folder)).collect() if keys[row.oid]}
    sent = parse_messages(matches).drop("__doc")
    # the broken run left a folder behind
    spark.range(3).write.csv(f"{tmp_path}/missing")

    def resume(sent, name):
        state = jobs.resume_reconciliation(key_rows(spark, folder), docs(spark, folder), sent,
                                           topic_files(f"{tmp_path}/{name}"), f"{tmp_path}/missing")
        return {row.oid: tuple(row[c] for c in ("listed", "published", "to_publish")) for row in state.collect()}

    assert resume(sent, "first") == wanted
    values = spark.read.parquet(f"{tmp_path}/first").select(F.col("value").cast("binary"))
    assert values.count() == sum(row[2] for row in wanted.values()) > 0
    added = parse_messages(values.withColumn("key", F.lit(None).cast("binary"))).drop("__doc")
    again = resume(sent.unionByName(added, allowMissingColumns=True), "second")
    assert again.keys() == wanted.keys() and not any(row[2] for row in again.values())
    missing = spark.read.option("header", "true").csv(f"{tmp_path}/missing").count()
    assert missing == sum(keys.values()) - sum(row[0] for row in wanted.values())
