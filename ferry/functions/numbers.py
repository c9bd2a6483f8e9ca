"""Strict number parsing that never guesses (ANSI-safe: failures give null)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c, trim_spaces: bool = False, bits: int = 32) -> Column:
    """Optional sign and ASCII digits as an int (or bigint for ``bits=64``), else null.

    With ``trim_spaces`` only leading and trailing U+0020 are removed first.
    Out-of-range values give null.
    """
    text = _col(c)
    if trim_spaces:
        text = F.trim(text)
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(target))
