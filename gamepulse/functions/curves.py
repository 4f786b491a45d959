"""Running totals over ordered values, without one-task windows.

Curves and quantiles need, for every distinct value, how many rows lie on one side of
it. A window ordered over the whole table would run in a single task. Instead, rows are
range-partitioned by value and stored with the number of their range; each range is summed
in its own window partition, and the totals before it (one row per range) are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import materialize


def with_group_row(rows: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``stats``, which has one row per ``keys`` group, to ``rows``.

    Without keys, the only row of ``stats`` enters as a scalar subquery instead of a join.
    """
    if keys:
        return rows.join(stats, list(keys))
    return rows.withColumn("_row", stats.select(F.struct("*").alias("s")).scalar()).select("*", "_row.*").drop("_row")


def running_totals(df: DataFrame, order: Column, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over this row and those before it in ``order``.

    ``order`` must be unique within each ``keys`` group (e.g. distinct scores).
    There is at most one range per shuffle partition, so tasks keep their size as the data
    grows. The ranges are stored before use: every later pass sees the same ones.
    """
    keys = list(keys)
    ranged = materialize(df.repartitionByRange(*keys, order).withColumn("_r", F.spark_partition_id()))
    w = Window.partitionBy(*keys, "_r").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(*keys, "_r").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wo = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_r", *[F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0))
                                           .alias(f"_o_{c}") for c in cols])
    inside = ranged.select("*", *[F.sum(c).over(w).alias(f"_in_{c}") for c in cols])
    return inside.join(offsets, keys + ["_r"]).select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in cols])


def running_totals_desc(df: DataFrame, order_col: str, cols: Sequence[str],
                        keys: Sequence[str] = ()) -> DataFrame:
    """:func:`running_totals` from the highest ``order_col`` down."""
    return running_totals(df, F.col(order_col).desc(), cols, keys)
