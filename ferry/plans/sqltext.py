"""Builders for the DuckDB text of reference queries (used by the ``*_SQL`` constants).

Spark's ``to_json`` leaves null fields out and keeps field order; DuckDB's
``to_json`` of a whole row does not, so the reference text concatenates one
``"name":value`` piece per field and lets ``concat_ws`` skip the null ones.
"""

from __future__ import annotations


def json_object_sql(pairs: list[tuple[str, str]]) -> str:
    """SQL for a compact JSON object of ``(field name, SQL expression)`` pairs."""
    pieces = ", ".join(f"'\"{name}\":' || to_json({expr})" for name, expr in pairs)
    return f"concat('{{', concat_ws(',', {pieces}), '}}')"


def doc_json_sql(alias: str) -> str:
    """A stored document as JSON: ``_id`` as ``{"oid": ...}``, then the vehicle fields."""
    return json_object_sql([
        ("_id", f"{{'oid': {alias}._id.oid}}"),
        ("licensePlate", f"{alias}.licensePlate"), ("make", f"{alias}.make"),
        ("model", f"{alias}.model"), ("year", f"{alias}.year"),
    ])


def record_json_sql(cols: list[str]) -> str:
    """Text columns as a JSON object, in the given order."""
    return json_object_sql([(c, c) for c in cols])
