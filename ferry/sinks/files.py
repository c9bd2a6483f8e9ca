"""CSV folder writer.

The default save mode refuses an existing folder. ``lossless`` (the default)
writes a null marker that no text can look like (``ferry.functions.csvtext``), doubles
quotes and keeps leading and trailing spaces, so the folder reads back to the same rows with
``csv_scan`` and ``ferry.sources.LOSSLESS_CSV_READ``; Spark's plain defaults trim spaces and
lose null rows of one-column tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.csvtext import NULL_MARK, map_texts, marked

LOSSLESS_CSV_WRITE = {
    "nullValue": NULL_MARK,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_write(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None,
              partition_by: list[str] | None = None, lossless: bool = True,
              writers_per_value: int | None = None, shuffle: bool = True, **options) -> None:
    """Write a headed CSV folder.

    ``files`` shuffles the rows round-robin into exactly that many part files
    (each with a header); one file means one writing task, so keep it for small
    outputs. With ``shuffle=False`` the partitions are merged without a shuffle
    (``coalesce``), which also runs the upstream work in that many tasks.
    ``partition_by`` writes one sub-folder per value of those columns;
    with ``writers_per_value`` the rows are first shuffled by those columns plus a
    hash bucket, so each sub-folder gets at most that many files and a value
    that holds a large share of the rows is still written by that many tasks
    (pass ``maxRecordsPerFile`` to cap file sizes as well).
    """
    if files is not None:
        df = df.repartition(files) if shuffle else df.coalesce(files)
    elif partition_by and writers_per_value:
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(writers_per_value))
        df = df.repartition(*[F.col(f"`{c}`") for c in partition_by], bucket)
    if lossless:
        df = map_texts(df, lambda name, text: marked(text, empty=name in (partition_by or [])))
    writer = df.write.mode(mode).option("header", "true")
    if lossless:
        writer = writer.options(**LOSSLESS_CSV_WRITE)
    writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
