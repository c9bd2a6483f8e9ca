"""Keeping a table for several sinks."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Cache ``df`` while the block writes it to several sinks, then release it.

    A lost cached block is recomputed from the inputs; when both sinks must see
    one strict snapshot, use ``ferry.session.stage`` instead.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
