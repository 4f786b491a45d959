"""Anti-cheat jobs: player features, suspicion ranking, rule checks and their evaluation.

Reference SQL for each job is in :mod:`gamepulse.plans.anticheat_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.operators import cases
from gamepulse.operators import evaluation as V
from gamepulse.operators import features as FT
from gamepulse.operators import profiling as P
from gamepulse.operators.anomalies import anomaly_scores
from gamepulse.operators.clusters import clustered
from gamepulse.operators.models import MODEL_FEATURES
from gamepulse.operators.shifts import MATCH_STATISTICS, weekly_shifts
from gamepulse.session import materialize
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse, write_csv

FEATURE_COLS = ["matches_played", "avg_kills", "avg_deaths", "kd_ratio", "avg_accuracy",
                "stddev_accuracy", "avg_headshot_rate", "avg_reaction_time_ms",
                "stddev_reaction_time_ms", "avg_damage_dealt", "cheater_flag"]


def matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_events")


def player_features_all(spark: SparkSession, root: str) -> DataFrame:
    """Per-player averages, K/D ratio and label over all matches."""
    return FT.player_features_all(matches(spark, root))


def last_n_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each player's ten most recent matches, newest first."""
    return FT.last_n_matches(matches(spark, root), 10)


def player_features_last10(spark: SparkSession, root: str) -> DataFrame:
    """Per-player features over each player's latest ten matches."""
    return FT.player_features_last_n(matches(spark, root), 10)


def engineered_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest-ten features plus z-scores, suspicion score and consistency flag (not written).

    The latest-ten features are needed twice, for their population statistics and for the
    scores, so they are materialised; the match feed is read once.
    """
    return FT.engineer(_last10(spark, root))


def _last10(spark: SparkSession, root: str) -> DataFrame:
    """Latest-ten features materialised once in the shared checkpoint folder.

    Reports below make several passes over the per-player table (statistics,
    brackets, running sums); reading a checkpoint avoids re-aggregating the
    match feed for each pass and cuts the lineage.
    """
    return materialize(player_features_last10(spark, root))


def _engineered(spark: SparkSession, root: str) -> DataFrame:
    """Engineered features materialised once in the shared checkpoint folder."""
    return materialize(FT.engineer(_last10(spark, root)))


def build_player_features(match_rows: DataFrame, warehouse: Warehouse,
                          csv_path: str | None = None) -> DataFrame:
    """Write the latest-ten feature table, the engineered table and its CSV export.

    The engineered step reads the written latest-ten table back, so the
    per-player aggregation runs once even though two outputs depend on it.
    """
    last10 = FT.player_features_last_n(match_rows, 10)
    warehouse.replace_table(last10, "curated", "player_features_last10")
    stored = warehouse.read_table("curated", "player_features_last10")
    engineered = FT.engineer(stored)
    warehouse.replace_table(engineered, "curated", "player_features_engineered")
    result = warehouse.read_table("curated", "player_features_engineered")
    write_csv(result, csv_path or f"{warehouse.root}/exports/player_features_engineered_csv", single_file=False)
    return result


def player_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store engineered player features (latest ten matches, z-scores, flags)."""
    return build_player_features(matches(spark, root), Warehouse(spark))


def top_by_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Ten players with the highest recent average accuracy."""
    return FT.top_by_accuracy(_last10(spark, root), 10)


def top_by_suspicion(spark: SparkSession, root: str) -> DataFrame:
    """Twenty players with the highest suspicion score, for manual review."""
    return FT.top_by_suspicion(_engineered(spark, root), 20)


def rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Players caught by the three-threshold rule on their latest ten matches."""
    return FT.rule_flags(_last10(spark, root))


def rolling_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """The three-threshold rule after every match over the trailing ten matches."""
    return FT.rolling_rule_flags(matches(spark, root), 10)


def legit_bounds(spark: SparkSession, root: str) -> DataFrame:
    """95th-percentile accuracy and headshot rate and 5th-percentile reaction time of legit players."""
    legit = _last10(spark, root).where(F.col("cheater_flag") == 0)
    return P.quantile_bounds(legit, [("avg_accuracy", 0.95), ("avg_headshot_rate", 0.95),
                                     ("avg_reaction_time_ms", 0.05)])


def suspicion_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly per-player suspicion from trailing-ten-match means against fixed statistics."""
    m = matches(spark, root)
    stats = FT.population_stats(FT.player_features_last_n(m, 10))
    return FT.suspicion_trend(FT.rolling_rule_flags(m, 10), stats)


def score_drift(spark: SparkSession, root: str, tolerance: float | None = None) -> DataFrame:
    """Weekly 95th percentile of suspicion scores and its week-over-week change.

    With ``tolerance``, a ``drift_alert`` column marks weeks whose change exceeds it
    in either direction (a retraining trigger).
    """
    trend = materialize(suspicion_trend(spark, root).where(F.col("suspicion_score").isNotNull()))
    q = P.grouped_quantile(trend, ["week_start"], "suspicion_score", 0.95)
    w = Window.orderBy("week_start")
    out = q.select("week_start", F.col("n").cast("long").alias("players"),
                   F.col("value_q").alias("p95"),
                   (F.col("value_q") - F.lag("value_q").over(w)).alias("change"))
    if tolerance is not None:
        out = out.withColumn("drift_alert", F.coalesce(F.abs(F.col("change")) > tolerance, F.lit(False)))
    return out


def score_drift_alerts(spark: SparkSession, root: str, tolerance: float = 0.25) -> DataFrame:
    """Weeks whose 95th percentile of suspicion scores moved by more than ``tolerance``."""
    return score_drift(spark, root).where(F.abs("change") > tolerance)


def training_window_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Engineered features over the trailing 90 days of labelled matches."""
    window = FT.training_window(matches(spark, root), as_of, 90)
    return FT.engineer(FT.player_features_last_n(window, 10))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of legitimate and cheating players."""
    return P.class_balance(_last10(spark, root))


def feature_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every latest-ten feature."""
    return P.describe(_last10(spark, root), FEATURE_COLS)


def feature_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per class for accuracy, headshot rate, reaction time and K/D."""
    return P.box_stats(_last10(spark, root),
                       ["avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms", "kd_ratio"])


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between every pair of eleven feature columns."""
    return P.correlation_matrix(_last10(spark, root), FEATURE_COLS)


def consistency_label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Players by consistency flag and cheater label."""
    return P.consistency_crosstab(_engineered(spark, root))


def feature_density_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per-class 40-bin density histograms of key features and the suspicion score."""
    return P.density_by_class(_engineered(spark, root),
                              ["avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms",
                               "kd_ratio", "suspicion_score"])


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    f = _last10(spark, root).where(F.col("cheater_flag").isNotNull())
    hit = FT.rule_hit(F.col("avg_accuracy"), F.col("avg_headshot_rate"), F.col("avg_reaction_time_ms"))
    return f.select(F.col("cheater_flag").alias("actual"), hit.cast("int").alias("predicted"))


def rule_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the three-threshold rule against the cheater label."""
    return V.confusion_matrix(_rule_predictions(spark, root))


def rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the three-threshold rule."""
    return V.classification_report(V.confusion_matrix(_rule_predictions(spark, root)))


def rule_positive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cheater-class precision, recall and F1 of the rule, rounded to 4 decimals."""
    return V.positive_class_metrics(V.confusion_matrix(_rule_predictions(spark, root)))


def suspicion_scored(spark: SparkSession, root: str) -> DataFrame:
    """Labelled players with their suspicion score rounded to 9 decimals (ties stay ties)."""
    e = _engineered(spark, root)
    return e.where(F.col("cheater_flag").isNotNull() & F.col("suspicion_score").isNotNull()).select(
        "player_id", F.col("cheater_flag").alias("label"), F.round("suspicion_score", 9).alias("score"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    """Per-distinct-score counts and running totals, materialised for the curve reports."""
    return materialize(V.score_points(suspicion_scored(spark, root)))


def suspicion_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the suspicion score as a cheat detector."""
    return V.roc_curve(_points(spark, root))


def suspicion_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the suspicion score."""
    points = _points(spark, root)
    auc = V.roc_auc(points)
    totals = points.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"))
    # An empty scored set still reports its zero totals.
    return totals.select(auc.select("auc").scalar().alias("auc"), "positives", "negatives")


def suspicion_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve of the suspicion score with the positive-rate baseline."""
    return V.pr_curve(_points(spark, root))


def suspicion_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the suspicion score."""
    points = _points(spark, root)
    ap = V.average_precision(points)
    return points.agg(F.count(F.lit(1)).alias("_n")).select(ap.select("ap").scalar().alias("ap"))


def suspicion_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, FPR and queue size of the suspicion score at cut-offs -5..15."""
    return V.threshold_sweep(suspicion_scored(spark, root), list(range(-5, 16)), cutoff_type="int")


def approx_match_stat_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of per-match accuracy, headshot rate and reaction time by label."""
    m = FT.unique_matches(matches(spark, root)).where(F.col("is_cheater").isNotNull())
    q = P.approx_stat_quantiles(m, ["accuracy", "headshot_rate", "avg_reaction_time_ms"],
                                ["is_cheater"], [0.05, 0.25, 0.5, 0.75, 0.95])
    return q.select("column_name", "is_cheater", "q", "value", "n")


def match_stat_shift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly shift of every match statistic's distribution, to spot game changes that call for retraining."""
    return weekly_shifts(FT.unique_matches(matches(spark, root)), "match_date", MATCH_STATISTICS)


def player_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Players grouped by behaviour without labels, to spot-check small groups for unknown cheats."""
    return clustered(_engineered(spark, root), "player_id", MODEL_FEATURES)


def player_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each player's behaviour is, without labels, to find cheats that no model knows."""
    return anomaly_scores(_engineered(spark, root), "player_id", MODEL_FEATURES)


def appeal_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Case file of each player the rolling rule ever flagged."""
    return cases.appeal_evidence(materialize(rolling_rule_flags(spark, root)), _engineered(spark, root))
