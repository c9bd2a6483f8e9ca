"""Writers: CSV folders, document collections and message topics."""

from ferry.sinks.files import LOSSLESS_CSV_WRITE, csv_write
from ferry.sinks.collection import replace_collection, upsert_by_key, write_collection
from ferry.sinks.persist import persisted
from ferry.sinks.topic import publish

__all__ = ["LOSSLESS_CSV_WRITE", "csv_write", "replace_collection", "upsert_by_key", "write_collection", "persisted", "publish"]
