"""Streaming economy jobs: clean event table, live daily active users and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.session import materialize
from gamepulse.sources.schemas import ECONOMY_EVENTS
from gamepulse.sources.warehouse import Warehouse
from gamepulse.streaming.common import (checkpoint_for, output_for, overwrite_partitions, read_or_empty,
                                        run_available, stream_table, use_rocksdb_state,
                                        write_batch_folder)

IAP = "iap_purchase"


def dedup_events(events: DataFrame, target: str):
    """Streaming writer: one row per event_id appended to ``target``.

    ``dropDuplicates`` without a watermark remembers every event_id in the state
    store, so a copy arriving any time later is still dropped and no event is
    ever discarded for lateness.
    """
    deduped = events.dropDuplicates(["event_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, target, batch_id)

    return deduped.writeStream.outputMode("append").foreachBatch(sink)


def economy_event_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream economy events into a clean table, dropping re-sent copies by event_id."""
    use_rocksdb_state(spark)
    target = output_for(Warehouse(spark).root, "economy_events_clean", root)
    run_available(dedup_events(stream_table(spark, root, "economy_events"), target),
                  checkpoint_for(spark, "economy_event_stream_dedup", root, target))
    return read_or_empty(spark, target, ECONOMY_EVENTS).select(*[f.name for f in ECONOMY_EVENTS.fields])


DAU_SCHEMA = T.StructType([T.StructField("dau", T.LongType()), T.StructField("activity_date", T.DateType())])


def live_dau(sessions: DataFrame, target: str):
    """Streaming writer: distinct users per start date, updated dates overwritten in ``target``.

    Distinct (date, user) pairs are kept in state, so repeated and out-of-order
    sessions never change a count; each batch rewrites only the dates it touched.
    """
    pairs = (sessions.where(F.col("session_start_ts").isNotNull())
             .select(F.to_date("session_start_ts").alias("activity_date"), "user_id")
             .dropDuplicates(["activity_date", "user_id"]))
    daily = pairs.groupBy("activity_date").agg(F.count("user_id").alias("dau"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.select(F.col("dau").cast("long"), "activity_date"), target,
                             ["activity_date"])

    return daily.writeStream.outputMode("update").foreachBatch(sink)


def streaming_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Maintain daily active users from the session feed read as a stream."""
    use_rocksdb_state(spark)
    target = output_for(Warehouse(spark).root, "daily_active_users", root)
    run_available(live_dau(stream_table(spark, root, "sessions"), target),
                  checkpoint_for(spark, "streaming_daily_active_users", root, target))
    return read_or_empty(spark, target, DAU_SCHEMA).select("activity_date", "dau")


REVENUE_SCHEMA = T.StructType([T.StructField("total_revenue", T.DecimalType(28, 2)),
                               T.StructField("payers", T.LongType()),
                               T.StructField("revenue_date", T.DateType())])
PAYER_DAY_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                                 T.StructField("_rev", T.DecimalType(28, 2)),
                                 T.StructField("revenue_date", T.DateType())])


def live_revenue(spark: SparkSession, events: DataFrame, target: str):
    """Streaming writer: daily purchase revenue and payers, each purchase counted once.

    State holds the purchase ids seen (de-duplication) and one revenue total per
    (date, user), so no state value grows with the number of payers. Each batch
    replaces the touched (date, user) rows in a payer-day table and re-totals only
    the touched dates from it; replaying a batch rewrites the same rows.
    """
    purchases = (events.where((F.col("event_type") == IAP) & F.col("event_ts").isNotNull())
                 .dropDuplicates(["event_id"]))
    per_user = purchases.groupBy(F.to_date("event_ts").alias("revenue_date"), "user_id").agg(
        F.sum("revenue_usd").alias("_rev"))
    payer_days, daily_path = f"{target}/payer_days", f"{target}/daily"

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("user_id", F.col("_rev").cast("decimal(28,2)").alias("_rev"), "revenue_date")
        fresh = materialize(fresh)
        dates = [r[0] for r in fresh.select("revenue_date").distinct().collect()]
        if not dates:
            return
        # Purchases without a user are a payer-day row of their own, replaced like any other.
        same = (F.col("o.revenue_date") == F.col("f.revenue_date")) & F.col("o.user_id").eqNullSafe(F.col("f.user_id"))
        old = (read_or_empty(spark, payer_days, PAYER_DAY_SCHEMA)
               .where(F.col("revenue_date").isin(*dates)).alias("o").join(fresh.alias("f"), same, "left_anti"))
        merged = materialize(old.unionByName(fresh))
        overwrite_partitions(merged, payer_days, ["revenue_date"])
        daily = merged.groupBy("revenue_date").agg(
            F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
            F.count("user_id").alias("payers"))
        overwrite_partitions(daily.select("total_revenue", "payers", "revenue_date"), daily_path,
                             ["revenue_date"])

    return per_user.writeStream.outputMode("update").foreachBatch(sink)


def streaming_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Maintain daily purchase revenue and payer counts from the event feed read as a stream."""
    use_rocksdb_state(spark)
    target = output_for(Warehouse(spark).root, "daily_revenue", root)
    run_available(live_revenue(spark, stream_table(spark, root, "economy_events"), target),
                  checkpoint_for(spark, "streaming_daily_revenue", root, target))
    return read_or_empty(spark, f"{target}/daily", REVENUE_SCHEMA).select(
        "revenue_date", "total_revenue", "payers")
