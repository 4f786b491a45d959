"""Running currency balances of users, in slices of time with carried totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_balances(events: DataFrame, slice_unit: str = "hour") -> DataFrame:
    """Each soft-currency event with the user's ``balance_before`` and ``balance_after`` it.

    Events run by time, then event id; a null change counts as 0. A user's history is cut into
    slices of one ``slice_unit`` of time. Slices are summed on their own, and their totals,
    one row per user and slice, give the balance that each starts from. So a user with a
    large share of all events is spread over many tasks.
    """
    rows = (events.where("user_id is not null and event_ts is not null")
            .select("event_id", "user_id", "event_ts", "item_id", F.coalesce("soft_delta", F.lit(0)).cast("long").alias("_change")).distinct()
            .withColumn("_slice", F.date_trunc(slice_unit, "event_ts")))
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("user_id", "_slice").agg(F.sum("_change").alias("_total"))
               .select("user_id", "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried")))
    so_far = Window.partitionBy("user_id", "_slice").orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.col("_carried") + F.sum("_change").over(so_far)
    return (rows.join(carried, ["user_id", "_slice"]).withColumn("balance_after", after)
            .select("event_id", "user_id", "event_ts", "item_id", (F.col("balance_after") - F.col("_change")).alias("balance_before"), "balance_after"))


def depletions(balances: DataFrame) -> DataFrame:
    """Events that take a balance from above 0 to 0 or below."""
    return balances.where("balance_before > 0 and balance_after <= 0")
