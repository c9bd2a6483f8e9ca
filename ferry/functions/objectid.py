"""ObjectId shaping: the document store's 12-byte id, written as 24 hex digits.

A document carries it as ``struct<oid: string>``; key lists and CSV files carry
the bare text. Wrapping does not validate (a wrapped null is a non-null struct
with a null ``oid``), so validity is always tested on the text.
"""

from __future__ import annotations

from random import getrandbits

from pyspark.sql import Column
from pyspark.sql import functions as F

# 24 hex digits; \z anchors at the very end so a trailing line break does not pass.
OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"
LOWER_OBJECT_ID_PATTERN = r"^[0-9a-f]{24}\z"
# White space trimmed from keys before normalising: space, tab, CR and LF.
KEY_TRIM_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_object_id(c) -> Column:
    """Text id to ``struct<oid: string>``, unchanged and unvalidated."""
    return F.struct(_col(c).alias("oid"))


def unwrap_object_id(c) -> Column:
    """``struct<oid>`` to its text (null struct or null oid gives null)."""
    return _col(c).getField("oid")


def is_object_id(c, lower_only: bool = False) -> Column:
    """True when the text is exactly 24 hex digits (no trimming); null for null."""
    return _col(c).rlike(LOWER_OBJECT_ID_PATTERN if lower_only else OBJECT_ID_PATTERN)


def lower_hex(c) -> Column:
    """Lower-case only the letters A-F, leaving every other character alone."""
    return F.translate(_col(c), "ABCDEF", "abcdef")


def normalize_object_id(c) -> Column:
    """Strip outer space/tab/CR/LF and lower-case A-F; null stays null."""
    return lower_hex(F.regexp_replace(_col(c), KEY_TRIM_PATTERN, ""))


def creation_seconds(c) -> Column:
    """Seconds since the epoch held in the first 8 hex digits of a valid id, else null."""
    text = _col(c)
    return F.when(is_object_id(text), F.conv(F.substring(text, 1, 8), 16, 10).cast("bigint"))


def new_object_id() -> Column:
    """A fresh id per row: 8 hex digits of the current second, then 16 of a row id that is unique
    within the DataFrame. The row ids start from a random pattern, so that two runs within one
    second don't give the same ones."""
    seconds = F.lpad(F.lower(F.hex(F.unix_timestamp(F.current_timestamp()))), 8, "0")
    row = F.lpad(F.lower(F.hex(F.monotonically_increasing_id().bitwiseXOR(F.lit(getrandbits(63))))), 16, "0")
    return F.concat(seconds, row)
