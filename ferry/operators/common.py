"""Shared column lists and small helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The stored fields of a vehicle record, in document order.
VEHICLE_FIELDS = ["licensePlate", "make", "model", "year"]
# A feed record: the id as text followed by the vehicle fields.
RECORD_COLUMNS = ["_id"] + VEHICLE_FIELDS


def q(name: str):
    """A column reference that is safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def id_text(docs: DataFrame, id_col: str = "_id") -> Column:
    """A document's id as text, whether it is stored as an ObjectId struct or as a plain value."""
    if isinstance(docs.schema[id_col].dataType, StructType):
        return q(id_col).getField("oid")
    return q(id_col).cast("string")


def flat_documents(docs: DataFrame, id_col: str = "_id", oid_name: str = "oid") -> DataFrame:
    """Documents with the id flattened to its text as ``oid``, then the vehicle fields."""
    return docs.select(id_text(docs, id_col).alias(oid_name),
                       *[q(c) for c in VEHICLE_FIELDS])


def check_free(df: DataFrame, *names: str) -> None:
    """Refuse helper column names that would clash with the caller's columns."""
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"column names already in use: {clash}")
