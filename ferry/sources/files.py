"""File readers.

CSV files are read with a header and, unless inference is asked for, every column
as text, so ids keep their leading zeros. A directory is read as one table: files
are combined by column position, each header skipped, duplicates kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.csvtext import NULL_MARK, map_texts, unmarked

# Options that read back exactly what the lossless writer wrote: a null marker
# distinct from the empty string, doubled quotes, and records spanning lines.
LOSSLESS_CSV_READ = {"nullValue": NULL_MARK, "escape": '"', "multiLine": "true"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_back(df: DataFrame, options: dict) -> DataFrame:
    """Rows just read with these options; those of ``LOSSLESS_CSV_READ`` also take the writer's marks off the texts."""
    return map_texts(df, lambda name, text: unmarked(text)) if options.get("nullValue") == NULL_MARK else df


def csv_stream(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """The rows of headed CSV files as the files arrive in ``path``."""
    return read_back(spark.readStream.schema(schema).option("header", "true").options(**options).csv(path), options)


def csv_scan(spark: SparkSession, path: str, infer: bool = False, schema=None,
             **options) -> DataFrame:
    """Read CSV with a header; all columns text unless ``infer`` or a schema is given."""
    reader = spark.read.option("header", "true").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return read_back(reader.csv(path), options)


def csv_scan_dir(spark: SparkSession, path: str, file_column: str | None = None,
                 schema=None, **options) -> DataFrame:
    """Read every CSV file below ``path`` as one table.

    Sub-folders are searched too (no partition columns are derived from their
    names). With ``file_column`` each row also carries the name of its file,
    taken from the scan's file metadata.
    """
    df = csv_scan(spark, path, schema=schema, recursiveFileLookup="true", **options)
    if file_column:
        df = df.withColumn(file_column, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    return df


def text_scan(spark: SparkSession, path: str, file_column: str | None = None,
              line_sep: str = "\n") -> DataFrame:
    """One row per line (column ``value``), blank lines kept. Lines end only at ``line_sep``."""
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", line_sep).text(path)
    if file_column:
        df = df.withColumn(file_column, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    return df
