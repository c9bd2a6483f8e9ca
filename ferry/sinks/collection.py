"""Document collection writer.

With the ``mongodb`` connector, rows that carry ``_id`` replace the stored
document with that id and rows without one are inserted with a generated id;
that is the connector's own behaviour. A collection kept as files is replaced
whole, by a new version beside the old one; ``upsert_by_key`` builds the merged table for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.endpoints import Endpoint
from ferry.snapshots import newest_snapshot, write_snapshot


def write_collection(df: DataFrame, endpoint: Endpoint, mode: str | None = None) -> None:
    """Store ``df`` as documents of ``endpoint``.

    File collections default to refusing an existing folder; the connector
    defaults to appending (which upserts rows that carry ``_id``).
    """
    writer = df.write.format(endpoint.format).options(**endpoint.options)
    if mode is None:
        mode = "errorifexists" if endpoint.is_file else "append"
    writer = writer.mode(mode)
    if endpoint.path:
        writer.save(endpoint.path)
    else:
        writer.save()


def replace_collection(df: DataFrame, endpoint: Endpoint, number: int | None = None) -> None:
    """Store ``df`` as the new version of a collection of files, then switch to it.

    ``df`` may read the current version. If the write fails, that one stays in use. Versions are
    numbered on from the newest unless a ``number`` is given.
    """
    if number is None:
        newest = newest_snapshot(df.sparkSession, endpoint.path)
        number = 0 if newest is None else newest + 1
    write_snapshot(df, endpoint.path, number, endpoint.format)


def upsert_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The stored table with every key present in ``updates`` replaced by its update.

    ``updates`` must hold one row per key (a null key is one key). Unchanged rows
    stream through a null-safe left-anti join, so only the keys are shuffled
    against the updates.
    """
    kept = stored.join(updates.select(F.col(key).alias("__upd_key")),
                       stored[key].eqNullSafe(F.col("__upd_key")), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
