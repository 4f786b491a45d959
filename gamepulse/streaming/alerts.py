"""Alerts on players whose rolling cheat rule fires, kept current as matches arrive.

Matches land in one folder per batch, by a hash of their player. A batch recomputes the alerts of
its own players from their matches in those folders and writes them, with empty alerts for
players who have none (any more), as one folder too. A player's alert is the one of the latest
batch that had their matches, so a late match can move or withdraw it. A batch that runs again
after a failure overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators.cases import ALERT, first_alerts
from gamepulse.operators.features import rolling_rule_flags
from gamepulse.session import materialize
from gamepulse.sources.schemas import MATCH_COLUMNS, MATCH_EVENTS
from gamepulse.sources.warehouse import Warehouse
from gamepulse.streaming.common import checkpoint_for, output_for, run_available, stream_table

BUCKETS = 64


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The standing alerts among those of all batches."""
    latest = alerts.groupBy("player_id").agg(F.max_by(F.struct(*ALERT), "batch").alias("a"))
    return latest.where("a.match_id is not null").select("player_id", "a.*")


def alert_writer(matches: DataFrame, output: str, buckets: int = BUCKETS, n: int = 10):
    """Streaming writer that keeps the alerts under ``output`` current with ``matches``."""
    schema = T.StructType([*MATCH_EVENTS.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("player_id"), F.lit(buckets)).cast("int").alias("bucket")
        batch.select(*MATCH_COLUMNS, bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{output}/matches/batch={batch_id}")
        stored = spark.read.schema(schema).parquet(f"{output}/matches")
        players = materialize(stored.where(F.col("batch") == batch_id).select("player_id", "bucket").distinct())
        touched = [r.bucket for r in players.select("bucket").distinct().collect()]
        theirs = stored.where(F.col("bucket").isin(touched)).join(players.select("player_id"), "player_id", "left_semi")
        alerts = players.select("player_id").join(first_alerts(rolling_rule_flags(theirs.select(*MATCH_COLUMNS), n)), "player_id", "left")
        alerts.write.mode("overwrite").parquet(f"{output}/alerts/batch={batch_id}")

    return matches.writeStream.outputMode("append").foreachBatch(sink)


def rolling_rule_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream matches and alert on the first match after which a player's rolling rule fires."""
    output = output_for(Warehouse(spark).root, "rule_alerts", root)
    writer = alert_writer(stream_table(spark, root, "match_events", max_files_per_trigger), output)
    run_available(writer, checkpoint_for(spark, "rolling_rule_alerts", root, output))
    return current_alerts(spark.read.parquet(f"{output}/alerts"))
