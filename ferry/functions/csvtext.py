"""Texts as they stand in lossless CSV files.

A null is written as ``\\N``. So that no text looks like one, each text that begins with a backslash
gets one more in front. In folder names, where an empty text would look like a null, it is a single
backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_MARK = "\\N"
BACKSLASH = "\\"


def marked(text: Column, empty: bool = False) -> Column:
    """The text as written; with ``empty`` also for folder names."""
    special = text.startswith(BACKSLASH) | (text == "") if empty else text.startswith(BACKSLASH)
    return F.when(special, F.concat(F.lit(BACKSLASH), text)).otherwise(text)


def unmarked(text: Column) -> Column:
    """The text that ``marked`` was given."""
    return F.when(text.startswith(BACKSLASH), text.substr(2, 2**31 - 1)).otherwise(text)


def map_texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns by name."""
    return df.withColumns({field.name: change(field.name, F.col(f"`{field.name}`"))
                           for field in df.schema if isinstance(field.dataType, StringType)})
