"""Equal-width histograms computed on the cluster.

Each group's edges follow its own minimum and maximum (a constant group gets the
range ``value +/- 0.5``); bin ``b`` covers ``[lo, hi)`` and the last bin also
holds the maximum. Only one row of range statistics per group ever meets the
data, so the work is one aggregation pass plus one counting pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.curves import with_group_row


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str,
                          bins: int) -> DataFrame:
    """Return ``keys..., bin, lo, hi, n, group_n`` with one row per bin, empty bins included."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*keys).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"),
                                    F.count("_v").alias("group_n")).where("group_n > 0")
    same = F.col("_mn") == F.col("_mx")
    stats = (stats
             .withColumn("_start", F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")))
             .withColumn("_stop", F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")))
             .withColumn("_step", (F.col("_stop") - F.col("_start")) / F.lit(float(bins))))

    def edge_lo(b):
        return F.col("_start") + (b - 1).cast("double") * F.col("_step")

    def edge_hi(b):
        return F.when(b == bins, F.col("_stop")).otherwise(
            F.col("_start") + b.cast("double") * F.col("_step"))

    joined = with_group_row(vals, stats, keys)
    raw = F.least(F.greatest(
        F.floor((F.col("_v") - F.col("_start")) / F.col("_step")).cast("int") + 1, F.lit(1)),
        F.lit(bins))
    joined = joined.withColumn("_b0", raw)
    b0 = F.col("_b0")
    fixed = (F.when((F.col("_v") < edge_lo(b0)) & (b0 > 1), b0 - 1)
              .when((F.col("_v") >= edge_hi(b0)) & (b0 < bins), b0 + 1)
              .otherwise(b0))
    counts = joined.groupBy(*keys, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))

    grid = stats.select(*keys, "_start", "_stop", "_step", "group_n",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    grid = grid.select(*keys, "bin", edge_lo(b).alias("lo"), edge_hi(b).alias("hi"), "group_n")
    out = grid.join(counts, keys + ["bin"], "left").fillna(0, subset=["n"])
    return out.select(*keys, "bin", "lo", "hi", F.col("n").cast("long").alias("n"), "group_n")
