"""Places of rows in a whole order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.sources.store import Store


def numbered(df: DataFrame, order: list[str], store: Store, name: str) -> DataFrame:
    """``df`` with ``row_index``, each row's place (from 0) in the whole order by ``order``.

    Rows are range-partitioned and sorted, then written; a row's place is its place
    within its task plus the rows of all tasks before. Only one count per task passes
    through the driver. ``order`` should tell all rows apart that must not swap places.
    """
    spark = df.sparkSession
    placed = store.write(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        name,
    )
    task = F.shiftrightunsigned("_at", 33)
    before, starts = 0, []
    for r in placed.groupBy(task.alias("_task")).count().orderBy("_task").collect():
        starts.append((r["_task"], before))
        before += r["count"]
    offsets = spark.createDataFrame(starts, "_task long, _before long")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(offsets), "_task")
        .withColumn("row_index", F.col("_before") + within)
        .drop("_task", "_before", "_at")
    )


def ranked(df: DataFrame, group: str, order: list[str], store: Store, name: str) -> DataFrame:
    """``df`` with ``rank``, each row's place (from 0) in its group by ``order``; a large group is many tasks' work."""
    rows = numbered(df, [group, *order], store, name)
    first = rows.groupBy(group).agg(F.min("row_index").alias("_first"))
    return rows.join(first, group).withColumn("rank", F.col("row_index") - F.col("_first")).drop("row_index", "_first")
