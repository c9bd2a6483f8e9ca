"""Message topics in the broker's row shape.

Rows have ``key`` and ``value`` as bytes plus ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``, which is what Spark's Kafka
source returns; a folder of files with those columns reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry.endpoints import Endpoint

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def _kafka_options(endpoint: Endpoint) -> dict:
    opts = dict(endpoint.options)
    topic = opts.pop("topic", None)
    if topic and "subscribe" not in opts and "subscribePattern" not in opts:
        opts["subscribe"] = topic
    opts.setdefault("startingOffsets", "earliest")
    return opts


def read_topic(spark: SparkSession, endpoint: Endpoint) -> DataFrame:
    """Read all messages of a topic as a bounded table."""
    if endpoint.format == "kafka":
        return spark.read.format("kafka").options(**_kafka_options(endpoint)).load()
    return spark.read.format(endpoint.format).schema(TOPIC_SCHEMA).load(endpoint.path)


def read_topic_stream(spark: SparkSession, endpoint: Endpoint, max_files_per_trigger=None) -> DataFrame:
    """Read a topic as a stream from its earliest messages."""
    if endpoint.format == "kafka":
        return spark.readStream.format("kafka").options(**_kafka_options(endpoint)).load()
    reader = spark.readStream.format(endpoint.format).schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(endpoint.path)
