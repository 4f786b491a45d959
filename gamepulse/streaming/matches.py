"""Streaming match uploads: parse, quarantine and upsert; keep player cheat scores current.

The match table maintained here is partitioned by ``match_date`` and carries
each row's winning priority (upload time, upload id, line number; stored rows
rank lowest). A micro-batch rewrites only the date partitions its accepted rows
touch, merging by ``match_id`` with the same newest-upload-wins rule as the
batch upsert, so replaying a batch gives the same partitions again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import features as FT
from gamepulse.operators import models as M
from gamepulse.operators import uploads as U
from gamepulse.session import materialize
from gamepulse.sources.schemas import MATCH_COLUMNS, MATCH_EVENTS
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse
from gamepulse.streaming.common import (checkpoint_for, output_for, overwrite_partitions, path_exists,
                                        read_or_empty, run_available, stream_table, write_batch_folder)

PRIORITY = T.StructType([T.StructField("src", T.IntegerType()), T.StructField("at", T.TimestampNTZType()),
                         T.StructField("up", T.LongType()), T.StructField("ln", T.IntegerType())])
TABLE_SCHEMA = T.StructType([f for f in MATCH_EVENTS.fields if f.name != "match_date"]
                            + [T.StructField("_prio", PRIORITY), T.StructField("match_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                                  T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def _with_priority(rows: DataFrame, from_upload: bool) -> DataFrame:
    if from_upload:
        prio = F.struct(F.lit(1).alias("src"), F.col("uploaded_at").alias("at"),
                        F.col("upload_id").alias("up"), F.col("line_no").alias("ln"))
    else:
        prio = F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"),
                        F.lit(None).cast("long").alias("up"), F.lit(None).cast("int").alias("ln"))
    return rows.select(*MATCH_COLUMNS, prio.cast(PRIORITY).alias("_prio"))


def _pick(rows: DataFrame) -> DataFrame:
    others = [c for c in MATCH_COLUMNS if c != "match_id"] + ["_prio"]
    best = rows.groupBy("match_id").agg(F.max_by(F.struct(*others), F.col("_prio")).alias("_r"))
    return best.select("match_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def init_match_table(base: DataFrame, table: str) -> None:
    """Seed the stream-maintained match table from the stored matches (once)."""
    seeded = _pick(_with_priority(FT.unique_matches(base), False))
    overwrite_partitions(seeded.select(*[f.name for f in TABLE_SCHEMA.fields]), table, ["match_date"])


def merge_batch(spark: SparkSession, accepted: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Merge one batch of accepted upload rows into the date partitions it touches.

    Touched partitions are the batch rows' dates plus the dates where the
    batch's match_ids are already stored (found with a two-column scan). When a
    match moves to another date, its old copy stays in the old partition with a
    lower priority and readers resolve it (see :func:`read_match_table`).
    Returns the distinct ids of the players whose matches may have changed: those of
    the batch and those who held its matches before. They are noted in a folder beside
    the table first, because a replay of the batch no longer finds the former players.
    The merged partitions are checkpointed before they replace the ones they were read from.
    """
    acc = materialize(accepted)
    current = spark.read.schema(TABLE_SCHEMA).parquet(table)
    stored = materialize(current.select("match_id", "match_date", "player_id")
                         .join(acc.select("match_id").distinct(), "match_id", "left_semi"))
    noted = f"{table}_players/batch={batch_id}"
    acc.select("player_id").union(stored.select("player_id")).distinct().write.mode("append").parquet(noted)
    dates = {r[0] for r in acc.select("match_date").union(stored.select("match_date")).distinct().collect()}
    known = [d for d in dates if d is not None]
    keep = F.col("match_date").isin(*known) if known else F.lit(False)
    if None in dates:
        keep = keep | F.col("match_date").isNull()
    touched = current.where(keep)
    merged = _pick(touched.select(*MATCH_COLUMNS, "_prio").unionByName(_with_priority(acc, True)))
    merged = materialize(merged.select(*[f.name for f in TABLE_SCHEMA.fields]))
    overwrite_partitions(merged, table, ["match_date"])
    return spark.read.schema("player_id string").parquet(noted).distinct()


def upload_stream_writer(spark: SparkSession, uploads: DataFrame, table: str, quarantine: str,
                         on_merged=None):
    """Streaming writer: each micro-batch is parsed, quarantined and merged by match_id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(U.parse_upload_lines(batch))
        write_batch_folder(U.quarantined_rows(parsed), quarantine, batch_id)
        players = merge_batch(spark, U.accepted_rows(parsed, with_upload_time=True), table, batch_id)
        if on_merged is not None:
            on_merged(players, batch_id)

    return uploads.writeStream.outputMode("append").foreachBatch(sink)


def read_match_table(spark: SparkSession, table: str, players: DataFrame | None = None) -> DataFrame:
    """Current matches: per match_id the stored copy with the highest priority.

    ``players`` restricts the result to those players. All copies of their matches are
    compared, since the winning one may belong to somebody else.
    """
    rows = spark.read.schema(TABLE_SCHEMA).parquet(table).select(*MATCH_COLUMNS, "_prio")
    if players is None:
        return _pick(rows).select(*MATCH_COLUMNS)
    theirs = rows.select("match_id", "player_id").join(players, "player_id", "left_semi").select("match_id").distinct()
    current = _pick(rows.join(theirs, "match_id", "left_semi")).select(*MATCH_COLUMNS)
    return current.join(players, "player_id", "left_semi")


#: Written once the initial tables are complete; without it, a restart writes them again.
SEEDED = "_SEEDED"


def match_upload_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest match upload lines as a stream into the match table, surviving restarts."""
    base = output_for(Warehouse(spark).root, "match_ingest", root)
    table, quarantine = f"{base}/match_events", f"{base}/quarantine"
    if not path_exists(spark, f"{base}/{SEEDED}"):
        init_match_table(read_table(spark, root, "match_events"), table)
        Warehouse(spark).write_text(f"{base}/{SEEDED}", "")
    writer = upload_stream_writer(spark, stream_table(spark, root, "match_uploads"), table, quarantine)
    run_available(writer, checkpoint_for(spark, "match_upload_stream_ingest", root, base))
    return read_match_table(spark, table)


def read_quarantine(spark: SparkSession, root_dir: str) -> DataFrame:
    return read_or_empty(spark, root_dir, QUARANTINE_SCHEMA)


# -- re-scoring --------------------------------------------------------------------------

SCORE_SCHEMA = T.StructType([T.StructField("player_id", T.StringType()),
                             T.StructField("probability", T.DoubleType()),
                             T.StructField("prediction", T.IntegerType()),
                             T.StructField("bucket", T.IntegerType())])
BUCKETS = 64


def _bucket(col: str = "player_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def score_players_from_matches(match_rows: DataFrame, players: DataFrame | None, model: PipelineModel,
                               stats: DataFrame) -> DataFrame:
    """Features over each player's latest ten matches, engineered with fixed statistics, scored."""
    rows = match_rows if players is None else match_rows.join(players, "player_id", "left_semi")
    eng = FT.engineer(FT.player_features_last_n(rows, 10), stats)
    wide = M.wide_features(eng.select("player_id", F.col("cheater_flag").cast("int").alias("label"),
                                      F.array(*[F.col(c).cast("double") for c in M.MODEL_FEATURES])
                                      .alias("features")))
    s = M.score(model, wide, "boosted_trees", keep=("player_id",))
    return s.select("player_id", "probability", F.col("prediction").cast("int").alias("prediction"),
                    _bucket().alias("bucket"))


def rescore_players(spark: SparkSession, root: str, model: PipelineModel, stats: DataFrame,
                    model_version: str = "") -> DataFrame:
    """Stream uploads into a match table and keep every player's boosted-model score current.

    Each ``model_version`` has an output of its own, so no score of an older model remains.
    """
    base = output_for(Warehouse(spark).root, "player_rescore", f"{root}|{model_version}")
    table, quarantine, scores = f"{base}/match_events", f"{base}/quarantine", f"{base}/scores"
    stats = materialize(stats)
    if not path_exists(spark, f"{base}/{SEEDED}"):
        init_match_table(read_table(spark, root, "match_events"), table)
        initial = score_players_from_matches(read_match_table(spark, table), None, model, stats)
        overwrite_partitions(materialize(initial), scores, ["bucket"])
        Warehouse(spark).write_text(f"{base}/{SEEDED}", "")

    def on_merged(players: DataFrame, batch_id: int) -> None:
        # The players' new scores replace their old ones in the score buckets they touch. Players
        # left without matches keep a row without a score, so that even an emptied bucket is rewritten.
        scored = score_players_from_matches(read_match_table(spark, table, players), None, model, stats)
        fresh = materialize(players.join(scored.drop("bucket"), "player_id", "left").withColumn("bucket", _bucket()))
        merged = (spark.read.schema(SCORE_SCHEMA).parquet(scores)
                  .join(F.broadcast(fresh.select("bucket").distinct()), "bucket", "left_semi")
                  .join(fresh, "player_id", "left_anti").unionByName(fresh))
        overwrite_partitions(materialize(merged), scores, ["bucket"])

    writer = upload_stream_writer(spark, stream_table(spark, root, "match_uploads"), table, quarantine,
                                  on_merged)
    run_available(writer, checkpoint_for(spark, "streaming_player_rescore", root, base))
    current = spark.read.schema(SCORE_SCHEMA).parquet(scores).where("probability is not null")
    return current.select("player_id", "probability", "prediction")
