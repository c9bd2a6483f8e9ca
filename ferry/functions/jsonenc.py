"""JSON message encoding.

``to_json`` runs inside whole-stage codegen. It writes compact JSON, keeps field
order, leaves null fields out (set explicitly so a session setting cannot change
it), keeps non-ASCII characters unescaped and escapes control characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "true"}


def record_json(*cols) -> Column:
    """Pack the given columns, in order, into one JSON object text."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]), JSON_OPTIONS)


def row_json(df: DataFrame) -> Column:
    """Encode every column of ``df`` in table order."""
    return record_json(*[F.col(f"`{name}`") for name in df.columns])
