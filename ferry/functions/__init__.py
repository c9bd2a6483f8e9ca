"""Column expressions built only from Spark's built-in functions (they stay in codegen)."""

from ferry.functions.objectid import (
    creation_seconds, is_object_id, new_object_id, normalize_object_id, unwrap_object_id,
    wrap_object_id,
)
from ferry.functions.jsonenc import record_json, row_json
from ferry.functions.text import folded_words, space_count, space_tokens
from ferry.functions.numbers import strict_int

__all__ = [
    "creation_seconds", "is_object_id", "new_object_id", "normalize_object_id", "unwrap_object_id",
    "wrap_object_id", "record_json", "row_json", "folded_words", "space_count", "space_tokens",
    "strict_int",
]
