"""How far the distributions of values move from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Match statistics with the number of decimals they carry.
MATCH_STATISTICS = {"kills": 0, "deaths": 0, "assists": 0, "accuracy": 4, "headshot_rate": 4, "avg_reaction_time_ms": 1,
                    "shots_fired": 0, "damage_dealt": 0, "movement_speed_avg": 2, "play_duration_seconds": 0}
#: Neighbouring values whose counts one task adds up in order.
RANGE_VALUES = 4096


def weekly_shifts(rows: DataFrame, date: str, statistics: dict[str, int], range_values: int = RANGE_VALUES) -> DataFrame:
    """Largest gap between a week's distribution of each statistic and the week before's.

    One row per week with rows, but the first, and statistic: ``n`` and ``previous_n`` non-null
    values, and ``shift``, the largest difference between the shares of values up to any
    point. The week before is the latest earlier one with rows.

    Rows are first counted per week and value. Each range of neighbouring values adds up its
    counts on its own; the totals of lower ranges are then added. No task sees more than a range.
    """
    dated = rows.where(F.col(date).isNotNull()).select(F.date_trunc("week", date).cast("date").alias("week"), *statistics)
    weeks = (dated.select("week").distinct()
             .select("week", F.lag("week").over(Window.orderBy("week")).alias("previous")).where("previous is not null"))
    values = F.array(*[F.struct(F.lit(name).alias("statistic"), (F.col(name) * 10 ** digits).cast("long").alias("value"))
                       for name, digits in statistics.items()])
    counts = (dated.select("week", F.inline(values)).where("value is not null").groupBy("week", "statistic", "value").agg(F.count("*").alias("n")))
    sides = (counts.join(weeks, "week").select("week", "statistic", "value", F.col("n").alias("own"), F.lit(0).cast("long").alias("other"))
             .unionByName(counts.withColumnRenamed("week", "previous").join(weeks, "previous")
                          .select("week", "statistic", "value", F.lit(0).cast("long").alias("own"), F.col("n").alias("other"))))
    both = (sides.groupBy("week", "statistic", "value").agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
            .withColumn("range", F.floor(F.col("value") / range_values)))
    group = Window.partitionBy("week", "statistic")
    lower = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy("week", "statistic", "range").agg(F.sum("own").alias("own"), F.sum("other").alias("other")).select(
        "week", "statistic", "range", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("own", "other")],
        F.sum("own").over(group).alias("n"), F.sum("other").over(group).alias("previous_n"))
    upto = Window.partitionBy("week", "statistic", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c, n: F.try_divide(F.sum(c).over(upto) + F.col(f"{c}_below"), F.col(n))
    gaps = both.join(ranges, ["week", "statistic", "range"]).withColumn("gap", F.abs(share("own", "n") - share("other", "previous_n")))
    found = gaps.groupBy("week", "statistic").agg(F.max("n").alias("n"), F.max("previous_n").alias("previous_n"), F.max("gap").alias("shift"))
    every = weeks.select("week", F.explode(F.array(*map(F.lit, statistics))).alias("statistic"))
    return every.join(found, ["week", "statistic"], "left").select(
        F.col("week").alias("week_start"), "statistic", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("previous_n", F.lit(0)).alias("previous_n"), "shift")
