"""First alerts and case files of players that the rolling cheat rule flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.features import SLICE_ROWS, numbered_matches

#: z-scores by the signal they measure; of equal ones the first counts.
SIGNALS = {"accuracy": "accuracy_z_score", "headshot_rate": "headshot_z_score", "reaction_time": "reaction_z_score"}
ALERT = ["match_id", "match_date", "window_matches", "mean_accuracy", "mean_headshot_rate", "mean_reaction_time_ms"]


def first_alerts(flags: DataFrame) -> DataFrame:
    """Each flagged player's first flagged match: earliest date, then largest match id."""
    order = F.struct(-F.unix_date("match_date"), F.col("match_id"))
    return (flags.where("flagged").groupBy("player_id").agg(F.max_by(F.struct(*ALERT), order).alias("_first"))
            .select("player_id", "_first.*"))


def longest_streaks(flags: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``longest_streak`` per player: the most flagged matches in a row.

    A streak is a gap between matches that aren't flagged. Gaps inside a slice of the player's
    history are measured there, gaps across slices from the slices' first and last such match.
    """
    numbered = numbered_matches(flags, slice_rows)
    order = Window.partitionBy("player_id", "_slice").orderBy("_number")
    breaks = numbered.where("not flagged").select("player_id", "_slice", "_number", (F.col("_number") - F.lag("_number").over(order) - 1).alias("_gap"))
    slices = breaks.groupBy("player_id", "_slice").agg(F.min("_number").alias("_first"), F.max("_number").alias("_last"), F.max("_gap").alias("_gap"))
    before = F.lag("_last", 1, -1).over(Window.partitionBy("player_id").orderBy("_slice"))
    inner = (slices.withColumn("_gap", F.greatest("_gap", F.col("_first") - before - 1))
             .groupBy("player_id").agg(F.max("_gap").alias("_gap"), F.max("_last").alias("_last")))
    totals = numbered.groupBy("player_id").agg(F.count("*").alias("_matches"))
    tail = F.col("_matches") - F.coalesce("_last", F.lit(-1)) - 1
    return totals.join(inner, "player_id", "left").select("player_id", F.greatest("_gap", tail).alias("longest_streak"))


def appeal_evidence(flags: DataFrame, engineered: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Flag history, longest streak and strongest signal of each player ever flagged."""
    history = flags.where("flagged").groupBy("player_id").agg(
        F.count("*").alias("flagged_matches"), F.min("match_date").alias("first_flag_date"), F.max("match_date").alias("last_flag_date"))
    ever = flags.join(history.select("player_id"), "player_id", "left_semi")
    largest = F.greatest(*SIGNALS.values())
    top = F.coalesce(*[F.when(F.col(c) == largest, name) for name, c in SIGNALS.items()])
    return (history.join(longest_streaks(ever, slice_rows), "player_id").join(engineered, "player_id", "left")
            .select("player_id", "flagged_matches", "first_flag_date", "last_flag_date", "longest_streak",
                    *SIGNALS.values(), "suspicion_score", top.alias("top_signal")))
