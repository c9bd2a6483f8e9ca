"""Document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.endpoints import Endpoint
from ferry.snapshots import latest_snapshot


def read_collection(spark: SparkSession, endpoint: Endpoint, schema=None) -> DataFrame:
    """Read a whole collection. Without a schema the source infers one (the connector
    samples documents; file formats read their own schema).

    Of a collection of files that has been updated, this is the newest complete version.
    """
    if endpoint.is_file:
        newest = latest_snapshot(spark, endpoint.path, format=endpoint.format)
        if newest is not None:
            return newest
    reader = spark.read.format(endpoint.format).options(**endpoint.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(endpoint.path) if endpoint.path else reader.load()


def records_to_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A typed table from literal records (small inputs such as fixtures)."""
    return spark.createDataFrame(rows, schema)
