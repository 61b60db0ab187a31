"""Number all rows of a table in one global order, without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
_ROW_BITS = 33


def numbered(stored: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """The columns of ``stored`` with ``place``, the row's number from 0 in the given order.

    Rows are range-partitioned and sorted; only the sizes of the partitions are summed up.
    ``stored`` must be a stored table: rows that tie are told apart by where they stand in it, so
    that any number of equal rows can be spread over partitions, and a repeated task
    deals them out as before.
    """
    kept = stored.columns
    by = [*order, F.col("_row")]
    rows = stored.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    # The bounds of the partitions are sampled anew in every run of the plan, so the order is stored.
    rows = materialize(rows.select(*kept, F.monotonically_increasing_id().alias("_at")), f"{folder}/in-order")
    block = F.shiftright("_at", _ROW_BITS)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(block.alias("_block")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return rows.join(starts, block == F.col("_block")).select(*kept, (F.col("_start") + within).alias("place"))
