"""Text exports: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorgap.sources.store import Store


def write_lines(df: DataFrame, store: Store, name: str, column: str) -> DataFrame:
    """Write ``column`` as text lines under ``name`` and the table beside it.

    Returns the table read back from the written Parquet copy.
    """
    df.select(column).write.mode("overwrite").text(store.path(f"{name}_text"))
    return store.write(df, name)
