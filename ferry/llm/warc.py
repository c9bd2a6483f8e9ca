"""Write web pages as a set of WARC files, and read them back.

Records lie in the order of their ids. The sorted pages are cut into ranges of equal length; one
task writes a range and starts a new file whenever the compressed size reaches its limit. Ranges,
file names and bytes depend on the pages alone, so a second run writes the same files.

Tasks write under temporary names and report what they wrote. The reports of the attempts that
succeeded become the manifest; its files get their final names, and only then is the manifest
written. Without it there is no archive, and files that a lost task left behind are never read.

Headers, lengths and SHA-256 digests are made anew. Of pages with equal payloads of some length,
the one with the smallest id is written in full, and the others as ``revisit`` records that point to
it. Rows that share id and payload are written alike. Null payloads are written as empty ones. Null
ids come first and read back as null; a null url is left out. In urls, white space and control
characters are percent-encoded. Other columns are not read.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.session import scratch_path, stage

FILE_BYTES = 64 << 20
RANGE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 100
MANIFEST = "file string, temporary string, records long, bytes long"
RECORD = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string"
ID_PREFIX = "urn:record:"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, local or shared, and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(kind: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record, compressed on its own as the format asks."""
    head = {"WARC-Type": kind, "WARC-Date": date, **fields,
            "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in head.items() if value is not None]
    packer = zlib.compressobj(6, wbits=31)
    return b"".join([packer.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode()), packer.compress(block),
                     packer.compress(b"\r\n\r\n"), packer.flush()])


def record_name(record_id) -> str:
    return f"<{ID_PREFIX}{'' if record_id is None else quote(str(record_id), safe='')}>"


def page_record(date: str, page_id, url: str | None, payload: bytes, first) -> bytes:
    """A page's record; with the id of an equal page in ``first``, a reference to that one."""
    digest = sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Record-ID": record_name(page_id),
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F-\xA0\u2028\u2029]", lambda c: quote(c[0]), url),
        "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is None:
        return record("response", date, fields, http + payload)
    fields |= {"WARC-Refers-To": record_name(first),
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record("revisit", date, fields, http)


def write_range(path: str, date: str, file_bytes: int):
    """A function for ``mapInArrow`` that writes the sorted rows of its task and reports the files.

    A row with ``first`` precedes the pages with its id and digest, and says which record they repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = open_folder(path)
        out, names, written, records, number, part, repeats = None, None, 0, 0, 0, None, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": names[0], "temporary": names[1], "records": records, "bytes": written}])

        for batch in batches:
            for row in batch.to_pylist():
                key = row["id"], row["digest"]
                if row["first"] is not None:
                    repeats = key, row["first"]
                    continue
                if out and (written >= file_bytes or row["part"] != part):
                    yield close()
                    out, number = None, number + 1 if row["part"] == part else 0
                if out is None:
                    part, records = row["part"], 0
                    name = f"{part:07d}-{number:05d}.warc.gz"
                    names = name, f"{name}.{uuid.uuid4().hex}"
                    out = target.open_output_stream(f"{folder}/temporary/{names[1]}", compression=None)
                    written = out.write(record("warcinfo", date, {
                        "WARC-Record-ID": f"<urn:file:{name}>", "WARC-Filename": name,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                first = repeats[1] if repeats and repeats[0] == key else None
                written += out.write(page_record(date, row["id"], row["url"], (row["payload"] or "").encode(), first))
                records += 1
        if out:
            yield close()

    return run


def name_files(path: str):
    """A function for ``mapInArrow`` that gives reported files their final names; it may run twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = open_folder(path)
        for batch in batches:
            for row in batch.to_pylist():
                before, after = f"{folder}/temporary/{row['temporary']}", f"{folder}/data/{row['file']}"
                if target.get_file_info(before).type != fs.FileType.NotFound:
                    target.move(before, after)
                elif target.get_file_info(after).size != row["bytes"]:
                    raise FileNotFoundError(before)
            yield batch

    return run


def repeated_pages(sizes: DataFrame) -> DataFrame:
    """The pages whose payload an earlier page has: ``id``, ``digest`` and the ``first`` such id.

    At most 10,000 payloads can make up more than a ten-thousandth of all rows each. Those are sent
    to every task, so that no task has to take all copies of one payload.
    """
    firsts = stage(sizes.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "repeated-payloads")
    frequent = F.col("copies") * 10_000 > sizes.count()
    marked = sizes.select("id", "digest").join(
        F.broadcast(firsts.where(frequent).select("digest", F.struct("first").alias("known"))), "digest", "left")
    rare = marked.where("known is null").join(firsts.where(~frequent), "digest").select("id", "digest", "first")
    both = rare.union(marked.where("known is not null").select("id", "digest", "known.first"))
    return both.where("first is not null and not (id <=> first)").distinct()


def range_starts(sizes: DataFrame, range_bytes: int) -> list:
    """The first id of every range but the first: one for each ``range_bytes`` of sorted pages.

    Lengths are summed within each sorted partition and then over the partitions, so the result
    doesn't depend on how the table is split, and no task sorts all ids.
    """
    ordered = stage(sizes.groupBy("id").agg(F.sum(F.col("size") + 500).alias("size")).orderBy("id").withColumn(
        "block", F.spark_partition_id()), "sorted-ids")
    before = ordered.groupBy("block").agg(F.sum("size").alias("total")).select(
        "block", (F.sum("total").over(Window.orderBy("block")) - F.col("total")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("block").orderBy("id")) - F.col("size")
    ranges = ordered.withColumn("within", within).join(before, "block").groupBy(
        F.expr(f"(before + within) div {range_bytes}").alias("range")).agg(F.min("id").alias("id"))
    return [row.id for row in ranges.orderBy("range").collect()][1:]


def range_of(starts: list) -> Column:
    """The number of the range that an id lies in."""
    bounds = np.array(starts)

    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(bounds.dtype), side="right"))

    return F.when(F.col("id").isNull(), 0).otherwise(number(F.coalesce("id", F.lit(starts[0])))) if starts else F.lit(0)


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
               date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> None:
    """Write ``pages`` as an archive in the new folder ``path``, which all executors must reach.

    ``date`` is the capture time that the records state. Ids are whole numbers or texts.
    """
    spark = pages.sparkSession
    target, folder = open_folder(path)
    if target.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    for name in ("temporary", "data"):
        target.create_dir(f"{folder}/{name}", recursive=True)
    body = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.sha2(body, 256).alias("digest"),
                        F.col(f"`{url}`").alias("url"), body.alias("payload"))
    sizes = stage(rows.select("id", "digest", F.octet_length("payload").cast("long").alias("size")), "page-sizes")
    starts = range_starts(sizes, range_bytes)
    none = F.lit(None)
    records = rows.withColumn("first", none.cast(rows.schema["id"].dataType)).unionByName(
        repeated_pages(sizes).withColumns({"url": none.cast("string"), "payload": none.cast("string")}))
    placed = records.withColumn("part", range_of(starts)).repartitionById(len(starts) + 1, F.col("part"))
    reports = stage(placed.sortWithinPartitions("part", "id", "digest", F.col("first").isNull(), "url").mapInArrow(
        write_range(path, date, file_bytes), MANIFEST), "written-archives")
    named = stage(reports.mapInArrow(name_files(path), MANIFEST), "named-archives")
    named.drop("temporary").coalesce(1).write.parquet(f"{path}/manifest")


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's header fields and block, or None at the end; checks length and digest."""
    if not (version := stream.readline()):
        return None
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    if version != b"WARC/1.1\r\n" or stream.read(4) != b"\r\n\r\n" \
            or fields["WARC-Block-Digest"] != f"sha256:{sha256(block).hexdigest()}":
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    return fields, block


def read_files(path: str, payloads: bool):
    """A function for ``mapInArrow`` that turns the files of a manifest into their records."""

    def id_of(name: str | None) -> str | None:
        return unquote(name[1:-1].removeprefix(ID_PREFIX)) or None if name else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = open_folder(path)
        names = [field.split()[0] for field in RECORD.split(", ")] + ["payload"] * payloads
        kinds = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in names])
        for file in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, size = [], 0
            with target.open_input_stream(f"{folder}/data/{file}", compression=None) as packed, gzip.open(packed) as stream:
                while found := read_record(stream):
                    fields, block = found
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, body = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and sha256(body).hexdigest() != digest:
                        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
                    rows.append({
                        "id": id_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"], "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
                        "payload_digest": digest, "refers_to": id_of(fields.get("WARC-Refers-To")),
                        "payload": body.decode() if fields["WARC-Type"] == "response" else None})
                    size += len(block)
                    if size > 16 << 20 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return run


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of an archive: id, url, type, the payload's length and digest, and what it refers to.

    With ``payloads`` the ``payload`` of response records follows; digests are checked either way.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    files = manifest.repartition(min(max(manifest.count(), 1), 10_000))
    return files.mapInArrow(read_files(path, payloads), RECORD + ", payload string" * payloads)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to an archive in the checkpoint folder, as its records describe them."""
    path = scratch_path(spark, "archive")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_warc(spark, path, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
