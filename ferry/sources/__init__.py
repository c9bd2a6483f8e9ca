"""Readers: CSV files and directories, text files, tables, collections and topics."""

from ferry.sources.files import (
    LOSSLESS_CSV_READ, csv_scan, csv_scan_dir, csv_stream, read_table, text_scan,
)
from ferry.sources.collection import read_collection, records_to_table
from ferry.sources.topic import TOPIC_SCHEMA, read_topic, read_topic_stream

__all__ = [
    "LOSSLESS_CSV_READ", "csv_scan", "csv_scan_dir", "csv_stream", "read_table", "text_scan", "read_collection",
    "records_to_table", "TOPIC_SCHEMA", "read_topic", "read_topic_stream",
]
