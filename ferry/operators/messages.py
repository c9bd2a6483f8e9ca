"""Message topics: parsing, compaction, redelivery and partition checks.

Parsing stays on the JVM: the bytes are checked for UTF-8, parsed once into a
VARIANT (``try_parse_json``) and the record fields are read from it by path,
with their JSON types taken from ``schema_of_variant``.

Per-key questions ("the newest message of each key") are answered with a
``max`` over a struct ordered by (timestamp, partition, offset) instead of a
window: the aggregate is combined map-side, so a key that carries a large share
of all messages still costs each task one partial row.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.jsonenc import record_json
from ferry.functions.numbers import SIGNED_DIGITS
from ferry.functions.objectid import KEY_TRIM_PATTERN
from ferry.operators.common import VEHICLE_FIELDS, id_text, q

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
RECORD_FIELDS = ["_id"] + VEHICLE_FIELDS


def _field_type(v, path: str):
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_whole(text):
    """Whether a text is one JSON value with nothing after it: as a field, it leaves its neighbour readable."""
    return F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit(',"e":0}'))) == F.array(F.lit("d"), F.lit("e"))


def _field_text(v, text, name: str):
    """A field's string, or the compact JSON text of another type with its fields in their order."""
    return F.when(_field_type(v, f"$.{name}") == "STRING", F.try_variant_get(v, f"$.{name}", "string")).otherwise(
        F.get_json_object(text, f"$.{name}"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode and parse each message with the vehicle record schema.

    Adds ``key_text``, ``status`` ('ok', 'deleted', 'bad_utf8', 'bad_json') and,
    for 'ok' rows, ``oid``, ``licensePlate``, ``make``, ``model`` and ``year``. A
    record is 'ok' when it is one JSON object whose ``_id`` is a string or an object
    with a string ``oid`` (arrays and scalars have no ``_id``). Other JSON types in
    text fields come back as their compact JSON text; ``year`` is a JSON integer
    or a text of sign and digits within 32 bits. Also keeps the parsed VARIANT as
    ``__doc`` for callers that inspect the payload shape; drop it before writing.

    The VARIANT is parsed once per message. It leaves the parser through a generator of
    one row, because a filter on ``status`` or ``oid`` would otherwise move below the
    parsing and repeat it for every mention of the two columns.
    """
    value = F.col("value")
    valid = F.is_valid_utf8(value)
    df = (messages.withColumn("key_text", F.col("key").cast("string"))
          .withColumn("__doc", F.when(_is_whole(value.cast("string")), F.try_parse_json(F.when(valid, value.cast("string"))))))
    v = F.col("__doc")
    df = df.withColumn("__idk", _field_type(v, "$._id"))
    oid = (F.when(F.col("__idk") == "STRING", F.try_variant_get(v, "$._id", "string"))
           .when(F.col("__idk").startswith("OBJECT") & (_field_type(v, "$._id.oid") == "STRING"),
                 F.try_variant_get(v, "$._id.oid", "string")))
    df = df.withColumn("__oid", oid).withColumn("__yk", _field_type(v, "$.year"))
    status = (F.when(value.isNull(), "deleted")
              .when(~valid, "bad_utf8")
              .when(F.col("__oid").isNull(), "bad_json")
              .otherwise("ok"))
    df = df.select(*[q(c) for c in messages.columns], "key_text",
                   F.inline(F.array(F.struct("__doc", "__oid", "__yk", status.alias("status")))))
    ok = F.col("status") == "ok"
    year_text = F.try_variant_get(v, "$.year", "string")
    year = (F.when(F.col("__yk").isin(*INTEGER_TYPES), F.try_variant_get(v, "$.year", "int"))
            .when((F.col("__yk") == "STRING") & year_text.rlike(SIGNED_DIGITS), year_text.try_cast("int")))
    fields = [F.when(ok, F.col("__oid")).alias("oid")]
    fields += [F.when(ok, _field_text(v, value.cast("string"), c)).alias(c) for c in VEHICLE_FIELDS[:3]]
    fields.append(F.when(ok, year).alias("year"))
    return df.select(*messages.columns, "key_text", "status", *fields, "__doc")


def payload_shapes(parsed: DataFrame) -> DataFrame:
    """Per topic: messages, readable ones, and how their ``_id`` and ``year`` are typed,
    plus how many carry fields beyond the record schema."""
    v = F.col("__doc")
    ok = F.col("status") == "ok"
    id_kind = _field_type(v, "$._id")
    year_kind = _field_type(v, "$.year")
    extra = F.size(F.array_except(F.json_object_keys(F.to_json(v)), F.array(*[F.lit(c) for c in RECORD_FIELDS]))) > 0

    def count_ok(cond):
        return F.sum(F.when(ok & cond, 1).otherwise(0)).cast("bigint")

    numeric = year_kind.isin(*INTEGER_TYPES) | year_kind.startswith("DECIMAL") | year_kind.isin("DOUBLE", "FLOAT")
    return parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        count_ok(F.lit(True)).alias("ok"),
        count_ok(id_kind == "STRING").alias("flat_id"),
        count_ok(id_kind.startswith("OBJECT")).alias("nested_id"),
        count_ok(numeric).alias("year_number"),
        count_ok(year_kind == "STRING").alias("year_string"),
        count_ok(year_kind.isNull() | (year_kind == "VOID")).alias("year_missing"),
        count_ok(extra).alias("extra_fields"),
    )


def _newest(cols: list[str]):
    """A struct ordered by timestamp, then partition, then offset, carrying ``cols``."""
    return F.struct(F.col("timestamp").alias("__ts"), F.col("partition").alias("__p"),
                    F.col("offset").alias("__o"), *[F.col(c) for c in cols])


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The compacted topic: per (topic, key) the newest message; deleted keys dropped."""
    keyed = messages.where(F.col("key").isNotNull())
    newest = (keyed.groupBy("topic", "key")
              .agg(F.max(_newest(["value"])).alias("m")))
    return (newest.where(F.col("m.value").isNotNull())
            .select("topic", F.col("key").cast("string").alias("key_text"),
                    F.col("m.__p").alias("partition"), F.col("m.__o").alias("offset"),
                    F.col("m.__ts").alias("timestamp"), F.col("m.value").alias("value")))


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per group of identical messages (topic, key bytes, value bytes, nulls equal):
    the earliest copy by timestamp, partition, offset, with the group size as ``copies``."""
    first = messages.groupBy("topic", "key", "value").agg(
        F.min(_newest([])).alias("m"), F.count(F.lit(1)).alias("copies"))
    return first.select("topic", F.col("m.__p").alias("partition"), F.col("m.__o").alias("offset"),
                        "key", "value", F.col("m.__ts").alias("timestamp"), "copies")


def partition_report(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): counts, offset range, missing offsets, nulls and time range.

    Distinct offsets are counted by a first aggregation per offset, so no
    distinct aggregate has to expand the rows.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).alias("__nk"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("__nv"),
        F.min("timestamp").alias("__tmin"), F.max("timestamp").alias("__tmax"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("__n").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.sum("__nk").cast("bigint").alias("null_keys"),
        F.sum("__nv").cast("bigint").alias("null_values"),
        F.min("__tmin").alias("min_timestamp"),
        F.max("__tmax").alias("max_timestamp"),
    )


def late_messages(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Messages whose timestamp is older than some message at a smaller offset of the
    same partition, with ``lateness_us``.

    A topic partition can be far larger than one task, so the running maximum is
    built in two levels: offsets are cut into blocks of ``block``; the maximum of
    all earlier blocks comes from a window over the small per-block table, and
    only one block's rows are sorted together.
    """
    m = messages.select("topic", "partition", "offset", "timestamp",
                        F.floor(F.col("offset") / block).alias("__blk"))
    blocks = m.groupBy("topic", "partition", "__blk").agg(F.max("timestamp").alias("__bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "__blk", F.max("__bmax").over(before).alias("__prev"))
    inside = (Window.partitionBy("topic", "partition", "__blk").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("__inblk", F.max("timestamp").over(inside))
    joined = m.join(blocks, ["topic", "partition", "__blk"], "inner")
    earlier = F.greatest("__prev", "__inblk")
    late = joined.where(earlier.isNotNull() & (F.col("timestamp") < earlier))
    return late.select("topic", "partition", "offset", "timestamp",
                       (F.unix_micros(earlier) - F.unix_micros("timestamp")).alias("lateness_us"))


def hot_keys(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys carrying the most messages across topics, with their share of all
    rows (null keys count in the total but are not ranked).

    The total is one number, fetched with its own aggregation before the ranking
    is planned; the top ``n`` are taken with a distributed take-ordered.
    """
    counts = messages.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("key_text").asc()]
    top = (counts.select(F.col("key").cast("string").alias("key_text"), "messages")
           .orderBy(*order).limit(n))
    total = messages.count()
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key_text", "messages",
                      (F.col("messages") / F.lit(float(total) if total else None)).alias("share"))


def hour_start(ts_col: str = "timestamp"):
    """Start of the UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts_col)) / 3600) * 3600)


def counts_by_hour(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour: messages and distinct non-null keys (two-level count)."""
    per_key = (messages.select("topic", hour_start().alias("hour_start"), "key")
               .groupBy("topic", "hour_start", "key").agg(F.count(F.lit(1)).alias("__n")))
    return per_key.groupBy("topic", "hour_start").agg(
        F.sum("__n").alias("messages"), F.count("key").alias("keys"))


def approx_keys_per_topic(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact message count and a HyperLogLog++ estimate of distinct keys."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


def latest_ok_per_key(parsed: DataFrame) -> DataFrame:
    """Per non-null key, its newest 'ok' message whose record id equals the key."""
    cand = parsed.where((F.col("status") == "ok") & (F.col("oid") == F.col("key_text")))
    newest = cand.groupBy("key_text").agg(F.max(_newest(VEHICLE_FIELDS)).alias("m"))
    return newest.select(F.col("key_text").alias("oid"), *[F.col(f"m.{c}").alias(c) for c in VEHICLE_FIELDS])


def upsert_candidates(parsed: DataFrame) -> DataFrame:
    """Marks messages that may change the collection: keyed deletions, and readable
    records whose id equals their key."""
    keyed = F.col("key_text").isNotNull()
    cand = keyed & ((F.col("status") == "deleted") |
                    ((F.col("status") == "ok") & (F.col("oid") == F.col("key_text"))))
    return parsed.withColumn("candidate", F.coalesce(cand, F.lit(False)))


def winning_changes(candidates: DataFrame) -> DataFrame:
    """Per key the newest candidate: ``oid``, ``deleted`` and the record fields, plus the
    ordering struct fields ``__ts``, ``__p``, ``__o`` so later batches can be merged."""
    c = candidates.withColumn("deleted", F.col("status") == "deleted")
    newest = c.groupBy("key_text").agg(F.max(_newest(["deleted"] + VEHICLE_FIELDS)).alias("m"))
    return newest.select(F.col("key_text").alias("oid"), F.col("m.deleted").alias("deleted"),
                         *[F.col(f"m.{c}").alias(c) for c in VEHICLE_FIELDS],
                         F.col("m.__ts").alias("__ts"), F.col("m.__p").alias("__p"),
                         F.col("m.__o").alias("__o"))


def apply_changes(docs_flat: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection after the winning changes: deletions remove, records replace or insert."""
    kept = docs_flat.join(changes.select(F.col("oid").alias("__k")), F.col("oid") == F.col("__k"), "left_anti")
    upserts = changes.where(~F.col("deleted")).select("oid", *VEHICLE_FIELDS)
    return kept.unionByName(upserts)


def offset_gaps(log: DataFrame, block: int = 1 << 20) -> DataFrame:
    """The ranges of offsets that a consumer skipped between two offsets it read.

    ``log`` has a row for each read message (``topic``, ``partition``, ``offset``), in any order and
    with repeats. A partition can be far larger than one task, so offsets are cut into blocks of
    ``block``: gaps inside a block lie between neighbours there, and gaps over its edge between its
    first offset and the last one of the block before.
    """
    read = log.select("topic", F.col("partition").cast("long"), "offset",
                      F.floor(F.col("offset") / block).alias("block")).distinct()
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    edges = read.groupBy("topic", "partition", "block").agg(F.min("offset").alias("offset"), F.max("offset").alias("last"))
    between = Window.partitionBy("topic", "partition").orderBy("block")
    steps = read.select("topic", "partition", F.lag("offset").over(inside).alias("before"), "offset").union(
        edges.select("topic", "partition", F.lag("last").over(between), "offset"))
    return steps.where(F.col("offset") > F.col("before") + 1).select(
        "topic", "partition", (F.col("before") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"))


PLATE_FIELDS = ["oid", "make", "model", "year"]


def plate_changes(parsed: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """The messages at which a plate was first seen, or its vehicle or one of its fields changed.

    Plates are compared without outer white space and in upper case; messages are ordered by time,
    topic, partition and offset. ``changed_fields`` names what differs from the message before.

    One plate may be in a large share of all messages, so its history is cut into blocks of
    ``block_seconds``. A block's first message is compared with the last one of the block before,
    which comes from a small table of each block's last messages. ``parsed`` is read twice.
    """
    plate = F.translate(F.regexp_replace("licensePlate", KEY_TRIM_PATTERN, ""), ascii_lowercase, ascii_uppercase)
    seen = parsed.where("status = 'ok'").select(
        plate.alias("plate"), "timestamp", "topic", F.col("partition").cast("long"), "offset", *PLATE_FIELDS,
        F.floor(F.unix_micros("timestamp") / (block_seconds * 1_000_000)).alias("block")).where("plate != ''")
    order = ["timestamp", "topic", "partition", "offset"]
    state = F.struct(*PLATE_FIELDS)
    ends = seen.groupBy("plate", "block").agg(F.max(F.struct(*order, state.alias("state"))).alias("end"))
    carried = ends.select("plate", "block", F.lag("end.state").over(Window.partitionBy("plate").orderBy("block")).alias("carried"))
    before = F.coalesce(F.lag(state).over(Window.partitionBy("plate", "block").orderBy(*order)), F.col("carried"))
    compared = seen.join(carried, ["plate", "block"]).withColumn("before", before)
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), c) for c in PLATE_FIELDS]),
                         lambda name: name.isNotNull())
    first = F.col("before").isNull()
    return compared.withColumn("changed_fields", F.when(first, F.array().cast("array<string>")).otherwise(differing)).where(
        first | (F.size("changed_fields") > 0)).select("plate", *order, *PLATE_FIELDS, "changed_fields")


def schema_breaks(log: DataFrame, parsed: DataFrame) -> DataFrame:
    """How many messages of each sender fit the schema version that their header declares.

    ``log`` holds the headers (``producer_id``, ``schema_version``) by ``topic``, ``partition`` and
    ``offset``, possibly repeated; ``parsed`` comes from ``parse_messages`` with its ``__doc``.
    Version '1' has a text id and a text year, version '2' an id object and a numeric year; the year
    may be missing in both. Readable messages of any other version count as breaking.
    """
    doc = F.col("__doc")
    id_kind, year_kind = _field_type(doc, "$._id"), F.coalesce(_field_type(doc, "$.year"), F.lit("VOID"))
    number = year_kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | year_kind.startswith("DECIMAL")
    version = (F.when((id_kind == "STRING") & year_kind.isin("STRING", "VOID"), "1")
               .when(id_kind.startswith("OBJECT") & (number | (year_kind == "VOID")), "2"))
    place = ["topic", "partition", "offset"]
    read = parsed.select("topic", F.col("partition").cast("long"), "offset", "status", version.alias("fits"))
    headers = log.select("topic", F.col("partition").cast("long"), "offset", "producer_id", "schema_version").distinct()
    ok, fits = F.col("status") == "ok", F.coalesce(F.col("fits") == F.col("schema_version"), F.lit(False))
    return headers.join(read, place).groupBy("producer_id", "schema_version").agg(
        F.count("*").alias("messages"), F.count_if(F.col("status") == "deleted").alias("deleted"),
        F.count_if(F.col("status").isin("bad_utf8", "bad_json")).alias("unreadable"),
        F.count_if(ok & fits).alias("fitting"), F.count_if(ok & ~fits).alias("breaking"))


def resync_messages(winners: DataFrame, docs: DataFrame) -> DataFrame:
    """The messages that bring a topic back in line with the collection: ``key_text``, ``reason``, ``value``.

    ``winners`` holds the topic's newest change per id (``winning_changes``). ``reason`` is 'new' (never
    published), 'restored' (deleted in the topic), 'changed' or 'removed' (no such document, so the
    message is a deletion without a value).
    """
    stored = docs.select(id_text(docs).alias("__oid"), F.struct(*VEHICLE_FIELDS).alias("__own"),
                         record_json(*RECORD_FIELDS).alias("value"))
    both = winners.join(stored, F.col("oid") == F.col("__oid"), "full_outer")
    reason = (F.when(F.col("oid").isNull(), "new")
              .when(F.col("__oid").isNull(), F.when(~F.col("deleted"), "removed"))
              .when(F.col("deleted"), "restored")
              .when(~F.struct(*[F.col(c) for c in VEHICLE_FIELDS]).eqNullSafe(F.col("__own")), "changed"))
    return both.select(F.coalesce("__oid", "oid").alias("key_text"), reason.alias("reason"), "value").where("reason is not null")
