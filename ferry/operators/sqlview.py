"""Questions put to a table as SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_table(df: DataFrame, name: str, question: str) -> DataFrame:
    """The result of the SQL text ``question``, which names ``df`` as ``name``.

    The view exists only while the text is resolved and is gone afterwards, also when the text fails;
    its error is raised. A view of the caller's with the same name is never replaced: that is an error.
    """
    df.createTempView(name)
    try:
        return df.sparkSession.sql(question)
    finally:
        df.sparkSession.catalog.dropTempView(name)
