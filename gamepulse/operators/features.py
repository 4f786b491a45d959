"""Per-player anti-cheat features, suspicion score, rule checks and score trends.

Shuffle plan: deduplication keys on ``(player_id, match_id)`` and every later
step (latest-N window, per-player aggregates) keys on ``player_id``, so a single
exchange on ``player_id`` serves the window and the aggregation. The latest-N
filter on a ranking window lets Spark insert a partial per-player limit before
that exchange, so even a player holding a large share of all rows ships at most
N rows per map task. Population statistics are one-row aggregates used as
scalar subqueries, never joins against row-level data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.rounding import mean_half_up, round_ratio_half_up
from gamepulse.sources.schemas import MATCH_COLUMNS

#: Columns of per-player features over all matches.
FEATURES_ALL = ["player_id", "matches_played", "avg_kills", "avg_deaths", "kd_ratio",
                "avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms",
                "avg_damage_dealt", "cheater_flag"]

#: Columns of per-player features over the latest N matches.
FEATURES_LAST_N = ["player_id", "matches_played", "avg_kills", "avg_deaths", "kd_ratio",
                   "avg_accuracy", "stddev_accuracy", "avg_headshot_rate",
                   "avg_reaction_time_ms", "stddev_reaction_time_ms", "avg_damage_dealt",
                   "cheater_flag"]

#: Columns added by the engineering step.
ENGINEERED = ["accuracy_z_score", "headshot_z_score", "reaction_z_score", "suspicion_score",
              "consistency_flag"]


def unique_matches(matches: DataFrame) -> DataFrame:
    """One row per match_id (re-loaded copies are identical, so any copy serves).

    Copies of a match share its player, so keying on the pair keeps the work
    partitionable by player.
    """
    return matches.dropDuplicates(["player_id", "match_id"])


def _feature_aggs() -> list[Column]:
    kills, deaths = F.col("kills"), F.col("deaths")
    kd = round_ratio_half_up(F.sum(kills) * F.count(deaths), F.count(kills) * F.sum(deaths), 4)
    return [
        F.count(F.lit(1)).alias("matches_played"),
        mean_half_up("kills", 0, 2).alias("avg_kills"),
        mean_half_up("deaths", 0, 2).alias("avg_deaths"),
        kd.alias("kd_ratio"),
        mean_half_up("accuracy", 4, 4).alias("avg_accuracy"),
        mean_half_up("headshot_rate", 4, 4).alias("avg_headshot_rate"),
        mean_half_up("avg_reaction_time_ms", 1, 2).alias("avg_reaction_time_ms"),
        mean_half_up("damage_dealt", 0, 2).alias("avg_damage_dealt"),
        F.max(F.col("is_cheater").cast("int")).alias("cheater_flag"),
        F.round(F.stddev_samp(F.col("accuracy").cast("double")), 6).alias("stddev_accuracy"),
        F.round(F.stddev_samp(F.col("avg_reaction_time_ms").cast("double")), 4)
        .alias("stddev_reaction_time_ms"),
    ]


def player_features_all(matches: DataFrame) -> DataFrame:
    """Per-player means, K/D ratio and label over all of a player's matches.

    Means round the exact value half away from zero; K/D is the ratio of the
    unrounded means; the label is 1 if any match is labelled a cheat.
    """
    agg = unique_matches(matches).groupBy("player_id").agg(*_feature_aggs())
    return agg.select(*FEATURES_ALL)


def last_n_matches(matches: DataFrame, n: int = 10) -> DataFrame:
    """Each player's N most recent matches (date descending, then match_id ascending).

    ``dense_rank`` gives re-loaded copies of a match the same rank, so the rank
    filter can run (and be pushed below the exchange as a partial limit) before
    the copies are dropped.
    """
    dated = matches.where(F.col("match_date").isNotNull())
    w = Window.partitionBy("player_id").orderBy(F.col("match_date").desc(), F.col("match_id").asc())
    ranked = dated.withColumn("recency", F.dense_rank().over(w)).where(F.col("recency") <= n)
    kept = ranked.dropDuplicates(["player_id", "match_id"])
    return kept.select(*MATCH_COLUMNS, F.col("recency").cast("int").alias("recency"))


def player_features_last_n(matches: DataFrame, n: int = 10) -> DataFrame:
    """Per-player features over the latest N matches, with sample deviations.

    The label too is taken from those N matches only.
    """
    recent = last_n_matches(matches, n)
    return recent.groupBy("player_id").agg(*_feature_aggs()).select(*FEATURES_LAST_N)


def population_stats(features: DataFrame) -> DataFrame:
    """One row: mean and population deviation of the three z-scored features."""
    return features.agg(
        F.avg("avg_accuracy").alias("m_a"), F.stddev_pop("avg_accuracy").alias("s_a"),
        F.avg("avg_headshot_rate").alias("m_h"), F.stddev_pop("avg_headshot_rate").alias("s_h"),
        F.avg("avg_reaction_time_ms").alias("m_r"), F.stddev_pop("avg_reaction_time_ms").alias("s_r"))


def stat_columns(stats: DataFrame) -> dict[str, Column]:
    """The one-row statistics as a single scalar subquery, one field per statistic.

    A single subquery runs once; its per-player aggregation is the same
    exchange as the main plan's, so Spark reuses it instead of recomputing.
    """
    names = ["m_a", "s_a", "m_h", "s_h", "m_r", "s_r"]
    packed = stats.select(F.struct(*names).alias("s")).scalar()
    return {n: packed[n] for n in names}


def _z(value: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd != 0, (value - mean) / sd)


def engineer(features: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add z-scores, the suspicion score and the consistency flag.

    ``stats`` (from :func:`population_stats`) defaults to statistics over
    ``features`` itself; pass saved statistics to score new players the same way.
    Reaction time is negated, since faster reactions are more suspicious.
    """
    st = stats if stats is not None else population_stats(features)
    s = stat_columns(st)
    acc = _z(F.col("avg_accuracy"), s["m_a"], s["s_a"])
    hs = _z(F.col("avg_headshot_rate"), s["m_h"], s["s_h"])
    rt = -_z(F.col("avg_reaction_time_ms"), s["m_r"], s["s_r"])
    out = features.select(*FEATURES_LAST_N, acc.alias("accuracy_z_score"),
                          hs.alias("headshot_z_score"), rt.alias("reaction_z_score"))
    score = F.col("accuracy_z_score") + F.col("headshot_z_score") + F.col("reaction_z_score")
    flag = F.when((F.col("stddev_accuracy") < 0.05) & (F.col("stddev_reaction_time_ms") < 20), 1) \
        .otherwise(0)
    return out.select("*", score.alias("suspicion_score"), flag.cast("int").alias("consistency_flag"))


def top_by_accuracy(features: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the highest recent accuracy (a top-k report)."""
    ordered = (features.where(F.col("avg_accuracy").isNotNull())
               .orderBy(F.col("avg_accuracy").desc(), F.col("avg_reaction_time_ms").asc_nulls_last(),
                        F.col("player_id").asc())
               .limit(k))
    w = Window.orderBy(F.col("avg_accuracy").desc(), F.col("avg_reaction_time_ms").asc_nulls_last(),
                       F.col("player_id").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "player_id",
                          "avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms", "kd_ratio",
                          "matches_played", "cheater_flag")


def top_by_suspicion(engineered: DataFrame, k: int = 20) -> DataFrame:
    """The k most suspicious players; the score is rounded (halves to even) after ranking."""
    order = [F.col("suspicion_score").desc(), F.col("player_id").asc()]
    ordered = engineered.where(F.col("suspicion_score").isNotNull()).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "player_id",
                          "avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms",
                          F.bround("suspicion_score", 3).alias("suspicion_score"),
                          "consistency_flag", "cheater_flag")


def rule_hit(accuracy: Column, headshot: Column, reaction: Column,
             accuracy_min: float = 0.65, headshot_min: float = 0.60,
             reaction_max: float = 100.0) -> Column:
    """The three-threshold rule; a null never passes."""
    hit = (accuracy > accuracy_min) & (headshot > headshot_min) & (reaction < reaction_max)
    return F.coalesce(hit, F.lit(False))


def rule_flags(features: DataFrame) -> DataFrame:
    """Players whose latest-ten means pass all three cheat thresholds."""
    hit = rule_hit(F.col("avg_accuracy"), F.col("avg_headshot_rate"), F.col("avg_reaction_time_ms"))
    return features.where(hit).select("player_id", "avg_accuracy", "avg_headshot_rate",
                                      "avg_reaction_time_ms", "matches_played", "cheater_flag")


#: Matches of one player that a task frames together.
SLICE_ROWS = 10_000


def numbered_matches(rows: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Number each player's matches (``_number``, from 0) and cut them into slices (``_slice``).

    Matches run by date, then match_id descending. A match's number is the count of the
    player's matches on earlier dates plus its place on its own date.
    """
    days = rows.groupBy("player_id", "match_date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("player_id").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("player_id", "match_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("player_id", "match_date").orderBy(F.col("match_id").desc()))
    number = F.col("_earlier") + place - 1
    return (rows.join(days, ["player_id", "match_date"]).withColumn("_number", number).drop("_earlier")
            .withColumn("_slice", F.floor(F.col("_number") / slice_rows)))


def _sliced(rows: DataFrame, n: int, slice_rows: int) -> DataFrame:
    """Numbered matches where each slice also gets the ``n - 1`` matches before it (``_before``).

    Windows over ``player_id`` and ``_slice`` then see whole frames.
    """
    last = F.floor((F.col("_number") + n - 1) / slice_rows)
    return (numbered_matches(rows, slice_rows).withColumnRenamed("_slice", "_home")
            .withColumn("_slice", F.explode(F.sequence("_home", last)))
            .withColumn("_before", F.col("_slice") != F.col("_home")).drop("_home"))


def rolling_rule_flags(matches: DataFrame, n: int = 10, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The three-threshold rule after every match, over the trailing N matches.

    Each player's matches run in date order (ties by match_id descending); the
    window holds the match and up to N - 1 earlier ones. Histories are framed in
    slices of ``slice_rows`` matches, so a player with a very long one is spread
    over many tasks. Every mean rounds the exact windowed sum half away from zero.
    """
    m = unique_matches(matches.where(F.col("match_date").isNotNull())).select(
        "match_id", "player_id", "match_date", "accuracy", "headshot_rate", "avg_reaction_time_ms")
    w = Window.partitionBy("player_id", "_slice").orderBy("_number").rowsBetween(-(n - 1), 0)

    def wmean(col: str, scale: int, digits: int) -> Column:
        s = (F.sum(F.col(col)).over(w) * F.lit(10 ** scale)).cast("decimal(38,0)")
        c = F.count(F.col(col)).over(w) * F.lit(10 ** scale)
        return round_ratio_half_up(s, c, digits)

    out = _sliced(m, n, slice_rows).select(
        "match_id", "player_id", "match_date", "_before",
        F.count(F.lit(1)).over(w).cast("int").alias("window_matches"),
        wmean("accuracy", 4, 4).alias("mean_accuracy"),
        wmean("headshot_rate", 4, 4).alias("mean_headshot_rate"),
        wmean("avg_reaction_time_ms", 1, 2).alias("mean_reaction_time_ms"))
    out = out.where(~F.col("_before")).drop("_before")
    return out.withColumn("flagged", rule_hit(F.col("mean_accuracy"), F.col("mean_headshot_rate"),
                                              F.col("mean_reaction_time_ms")))


def suspicion_trend(rolling: DataFrame, stats: DataFrame) -> DataFrame:
    """Weekly suspicion score from the week's last rolling-window means.

    The population statistics enter as one scalar subquery.
    """
    week = F.date_trunc("week", F.col("match_date")).cast("date")
    # Rolling order is date ascending, then match_id descending: the week's last match
    # is the latest date with the smallest match_id on that date, i.e. the smallest
    # (-date, match_id). An aggregate pick keeps a hot player-week map-side.
    pick = F.struct(F.col("mean_accuracy"), F.col("mean_headshot_rate"), F.col("mean_reaction_time_ms"))
    key = F.struct(-F.datediff(F.col("match_date"), F.lit("1970-01-01").cast("date")), F.col("match_id"))
    last = (rolling.groupBy("player_id", week.alias("week_start")).agg(F.min_by(pick, key).alias("_p"))
            .select("player_id", "week_start", "_p.mean_accuracy", "_p.mean_headshot_rate",
                    "_p.mean_reaction_time_ms"))
    s = stat_columns(stats)
    score = (_z(F.col("mean_accuracy"), s["m_a"], s["s_a"])
             + _z(F.col("mean_headshot_rate"), s["m_h"], s["s_h"])
             - _z(F.col("mean_reaction_time_ms"), s["m_r"], s["s_r"]))
    return last.select("player_id", "week_start", "mean_accuracy", "mean_headshot_rate",
                       "mean_reaction_time_ms", score.alias("suspicion_score"))


def training_window(matches: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Labelled matches in ``(as_of - days, as_of]``; ``as_of`` defaults to the latest match date."""
    end = F.lit(as_of).cast("date") if as_of is not None else \
        matches.select(F.max("match_date")).scalar()
    return matches.where((F.col("match_date") > F.date_sub(end, days))
                         & (F.col("match_date") <= end) & F.col("is_cheater").isNotNull())
