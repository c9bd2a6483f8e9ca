"""The vehicle tables of a folder, as the jobs receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry.operators.common import flat_documents
from ferry.sources.files import read_table

FLAT_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("licensePlate", T.StringType()),
    T.StructField("make", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("year", T.IntegerType()),
])


def docs(spark: SparkSession, folder: str) -> DataFrame:
    """The document collection: ``_id struct<oid>`` and the vehicle fields."""
    return read_table(spark, folder, "car_docs")


def flat_docs(spark: SparkSession, folder: str) -> DataFrame:
    return flat_documents(docs(spark, folder))


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the CSV feed files, with ``source_file``."""
    return read_table(spark, folder, "car_files")


def key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the key-list files, with ``list_file``."""
    return read_table(spark, folder, "lookup_keys")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files, with ``file_name``."""
    return read_table(spark, folder, "text_lines")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message topic as read back from the broker."""
    return read_table(spark, folder, "topic_messages")


def consumer_log(spark: SparkSession, folder: str) -> DataFrame:
    """What a consumer recorded for each message it read, with the message's header fields."""
    return read_table(spark, folder, "consumer_log")


def transfer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic of plate transfers as read back from the broker."""
    return read_table(spark, folder, "transfer_messages")
