"""Cheat-model jobs: feature matrix, split, weights, training, scoring, evaluation, retraining.

Models and held-out sets are stored under ``<warehouse>/models`` and
``curated`` tables so a separate scoring job can load them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import evaluation as V
from gamepulse.operators import features as FT
from gamepulse.operators import models as M
from gamepulse.operators import policy
from gamepulse.operators.explanations import explained_scores
from gamepulse.plans.anticheat import build_player_features, engineered_features, matches
from gamepulse.session import materialize
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import TableMissing, Warehouse, latest_export, read_csv

SWEEP_CUTOFFS = [round(0.05 * i, 2) for i in range(1, 20)]


class ModelMissing(FileNotFoundError):
    """Raised when a saved cheat model cannot be found."""


def model_dir(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/models/{name}"


COMMITTED = "_COMMITTED"


def save_model(model: PipelineModel, warehouse: Warehouse, name: str,
               stats: DataFrame | None = None) -> str:
    """Save a fitted pipeline as a new version ``models/<name>/<version>``.

    Optional population statistics are stored inside the version; a marker file
    written last shows that the version is complete, so a reader
    never loads a half-written model and earlier versions stay loadable.
    """
    path = f"{model_dir(warehouse, name)}/{Warehouse.new_version()}"
    model.write().save(path)
    if stats is not None:
        stats.write.parquet(f"{path}/population_stats")
    warehouse.write_text(f"{path}/{COMMITTED}", "committed\n")
    return path


MODEL_SET = "cheat_models"


def save_model_set(fitted: dict[str, PipelineModel], warehouse: Warehouse, stats: DataFrame) -> str:
    """Save models trained together, with their population statistics, as one new version.

    The marker comes last, so readers see all of a version or an earlier one.
    """
    path = f"{model_dir(warehouse, MODEL_SET)}/{Warehouse.new_version()}"
    for name, model in fitted.items():
        model.write().save(f"{path}/{name}")
    stats.write.parquet(f"{path}/population_stats")
    warehouse.write_text(f"{path}/{COMMITTED}", "committed\n")
    return path


def latest_model_set(warehouse: Warehouse) -> str:
    """Folder of the newest complete model set; fail clearly when none was trained."""
    base = model_dir(warehouse, MODEL_SET)
    versions = [v for v in warehouse.list_dirs(base)
                if v.startswith("v") and warehouse.exists(f"{base}/{v}/{COMMITTED}")]
    if not versions:
        raise ModelMissing(f"no saved cheat models under {base}; run cheat_model_training first")
    return f"{base}/{versions[-1]}"


def load_model(warehouse: Warehouse, name: str, model_set: str | None = None) -> PipelineModel:
    """Load one model of a set, by default of the newest."""
    return PipelineModel.load(f"{model_set or latest_model_set(warehouse)}/{name}")


#: Fewest players that are worth a training task of their own.
PLAYERS_PER_TASK = 5_000


def prepared(engineered: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled players with their split flag and one column per feature, checkpointed.

    Training iterates over this table many times, so it is materialised once in
    the shared checkpoint folder (lineage cut, safe against executor loss). It is
    dealt over all cores: by its few bytes alone, adaptive execution would leave it
    in one or two partitions, and every pass of the training would wait for them.
    """
    fm = materialize(M.feature_matrix(engineered))
    split = M.stratified_split(fm, 0.2, seed)
    data = M.wide_features(fm.join(split.select("player_id", "in_test"), "player_id"))
    tasks = min(fm.sparkSession.sparkContext.defaultParallelism, fm.count() // PLAYERS_PER_TASK)
    return materialize(data.repartition(tasks, "player_id") if tasks > 1 else data)


def _weights(wide: DataFrame) -> DataFrame:
    return M.class_weights(wide.select("player_id", "label", "in_test"))


def fit_models(names, wide: DataFrame) -> dict[str, PipelineModel]:
    """Fit several models concurrently from driver threads.

    Each fit is a long chain of small Spark jobs; submitting them side by side
    lets the scheduler fill the cluster instead of running one chain at a time.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        fitted = list(pool.map(lambda n: fit_model(n, wide), names))
    return dict(zip(names, fitted))


def fit_model(name: str, wide: DataFrame) -> PipelineModel:
    train = wide.where(~F.col("in_test"))
    stats = M.training_stats(train)
    weights = _weights(wide)
    if name == "logistic_regression":
        return M.fit_logistic(M.weighted(train, weights, "balanced"), stats)
    if name == "random_forest":
        return M.fit_random_forest(M.weighted(train, weights, "balanced"), stats)
    if name == "boosted_trees":
        return M.fit_boosted_trees(M.weighted(train, weights, "pos_ratio"), stats)
    raise ValueError(f"unknown model {name}")


def held_out_scores(model: PipelineModel, wide: DataFrame, name: str) -> DataFrame:
    return M.score(model, wide.where(F.col("in_test")), name)


# -- table-level jobs --------------------------------------------------------------------

def _engineered(spark: SparkSession, root: str) -> DataFrame:
    """Engineered features materialised in the checkpoint folder (reused by several steps)."""
    return materialize(engineered_features(spark, root))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen model features in fixed order with the label, per labelled player."""
    return M.feature_matrix(engineered_features(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact class-proportional 80/20 split of labelled players."""
    return M.stratified_split(M.feature_matrix(_engineered(spark, root)))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced and positive-ratio class weights from training-set counts."""
    return M.class_weights(stratified_split(spark, root))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature scaled by the training mean and population deviation."""
    fm = M.feature_matrix(_engineered(spark, root))
    split = M.stratified_split(fm)
    return M.standardized_long(fm.join(split.select("player_id", "in_test"), "player_id"))


def _train_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    engineered = materialize(engineered_features(spark, root))
    wide = prepared(engineered)
    model = fit_model(name, wide)
    save_model(model, Warehouse(spark), f"single/{name}", FT.population_stats(engineered))
    return held_out_scores(model, wide, name).drop("model")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced L2 logistic regression; held-out players with probabilities."""
    return _train_one(spark, root, "logistic_regression")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest; held-out players with probabilities."""
    return _train_one(spark, root, "random_forest")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees weighted toward cheaters; held-out players with probabilities."""
    return _train_one(spark, root, "boosted_trees")


def cheat_score_explanations(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature adds to every player's cheat score, to justify bans in appeals."""
    engineered = _engineered(spark, root)
    wide = prepared(engineered)
    model = fit_model("boosted_trees", wide)
    means = {c: mean or 0.0 for c, (mean, _) in M.training_stats(wide.where(~F.col("in_test"))).items()}
    return explained_scores(engineered, model.stages[-1], means, M.MODEL_FEATURES)


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Normalised importances of the forest and boosted-tree models, top three marked."""
    wide = prepared(engineered_features(spark, root))
    fitted = fit_models(["random_forest", "boosted_trees"], wide)
    return M.importances(fitted["random_forest"], "random_forest", spark).unionByName(
        M.importances(fitted["boosted_trees"], "boosted_trees", spark))


def _all_held_out(spark: SparkSession, root: str) -> DataFrame:
    wide = prepared(engineered_features(spark, root))
    fitted = fit_models(M.MODEL_NAMES, wide)
    out = None
    for name in M.MODEL_NAMES:
        part = held_out_scores(fitted[name], wide, name)
        out = part if out is None else out.unionByName(part)
    return out


def model_confusion_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Held-out confusion matrix of each cheat model at probability 0.5."""
    s = _all_held_out(spark, root).select("model", F.col("label").alias("actual"),
                                          F.col("prediction").alias("predicted"))
    return V.confusion_matrix(s, ["model"])


def model_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Held-out precision, recall, FPR and queue size of each model at cut-offs 0.05..0.95."""
    return V.threshold_sweep(_all_held_out(spark, root), SWEEP_CUTOFFS, ["model"], score="probability")


def held_out_quality(scored: DataFrame) -> DataFrame:
    """Per model: cheater-class precision, recall, F1 at 0.5 and ROC AUC."""
    cm = V.confusion_matrix(scored.select("model", F.col("label").alias("actual"),
                                          F.col("prediction").alias("predicted")), ["model"])
    prf = V.positive_class_metrics(cm, ["model"], digits=None)
    auc = V.roc_auc(V.score_points(scored.select("model", "label", F.col("probability").alias("score")),
                                   ["model"]), ["model"])
    return prf.join(auc.select("model", F.col("auc").alias("roc_auc")), "model", "left")


def load_training_features(spark: SparkSession, warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Engineered features from the stored table, or from the CSV export when the table is missing."""
    try:
        return warehouse.read_table("curated", "player_features_engineered")
    except TableMissing:
        latest = latest_export(spark, csv_path)
        if latest is None:
            raise
        from gamepulse.sources.schemas import ENGINEERED_FEATURES
        return read_csv(spark, latest, ENGINEERED_FEATURES)


def fit_cheat_models(spark: SparkSession, root: str, warehouse: Warehouse) -> tuple[str, dict[str, PipelineModel], DataFrame]:
    """Build features, hold out a stratified fifth, fit and save three models.

    Returns the folder of the new model set, its models and the players they were fitted on.
    """
    csv_path = f"{warehouse.root}/exports/player_features_engineered_csv"
    build_player_features(matches(spark, root), warehouse, csv_path)
    wide = prepared(load_training_features(spark, warehouse, csv_path))
    warehouse.replace_table(wide.where(F.col("in_test")).select("player_id", "label", "features"),
                            "curated", "cheat_test_set")
    stats = FT.population_stats(warehouse.read_table("curated", "player_features_last10"))
    fitted = fit_models(M.MODEL_NAMES, wide)
    return save_model_set(fitted, warehouse, stats), fitted, wide


def train_cheat_models(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Fit and save the three cheat models and report their quality on the held-out fifth."""
    _, fitted, wide = fit_cheat_models(spark, root, warehouse)
    out = None
    for name in M.MODEL_NAMES:
        part = held_out_scores(fitted[name], wide, name)
        out = part if out is None else out.unionByName(part)
    q = held_out_quality(out)
    order = spark.createDataFrame([(n, i) for i, n in enumerate(M.MODEL_NAMES)], "model string, _o int")
    return order.join(q, "model").orderBy("_o").select("model", "precision", "recall", "f1", "roc_auc")


def cheat_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train, save and evaluate the three cheat classifiers."""
    return train_cheat_models(spark, root, Warehouse(spark))


def saved_or_new_model_set(spark: SparkSession, root: str, warehouse: Warehouse) -> str:
    """Folder of the newest model set; where none was ever saved, one is trained on ``root`` first."""
    try:
        return latest_model_set(warehouse)
    except ModelMissing:
        return fit_cheat_models(spark, root, warehouse)[0]


def score_players(spark: SparkSession, engineered: DataFrame, warehouse: Warehouse,
                  names=tuple(M.MODEL_NAMES)) -> DataFrame:
    """Score every player with each saved model (fails clearly if one is missing)."""
    model_set = latest_model_set(warehouse)
    models = {n: load_model(warehouse, n, model_set) for n in names}
    wide = M.wide_features(engineered.select(
        "player_id", F.col("cheater_flag").cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in M.MODEL_FEATURES]).alias("features")))
    out = None
    for n, model in models.items():
        part = M.score(model, wide, n)
        out = part if out is None else out.unionByName(part)
    return out


def cheat_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved cheat models and score every player."""
    return score_players(spark, engineered_features(spark, root), Warehouse(spark))


def escalation_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Moderation tier per player from the boosted model's probability and the rule.

    A warehouse without saved models gets them from the same matches first.
    """
    warehouse = Warehouse(spark)
    saved_or_new_model_set(spark, root, warehouse)
    eng = materialize(engineered_features(spark, root))
    scored = score_players(spark, eng, warehouse, ("boosted_trees",))
    return policy.escalation_tiers(scored, FT.rule_flags(eng))


@dataclass(frozen=True)
class MonthlyVersion:
    """A model fitted at a month end; without labelled players there is no ``model``."""

    as_of: date
    players: int
    cheaters: int
    held_out_auc: float | None
    model: PipelineModel | None


def monthly_versions(match_rows: DataFrame, warehouse: Warehouse) -> list[MonthlyVersion]:
    """Fit and save the boosted model at each month end on the trailing 90 days."""
    # Every month end from the first to the last month with a match (a short, bounded list).
    span = match_rows.agg(F.trunc(F.min("match_date"), "month").alias("lo"), F.trunc(F.max("match_date"), "month").alias("hi"))
    months = [r[0] for r in span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select(F.last_day("m").alias("as_of")).orderBy("as_of").collect()]

    def version(as_of):
        eng = FT.engineer(FT.player_features_last_n(FT.training_window(match_rows, as_of, 90), 10))
        wide = prepared(eng)
        counts = wide.agg(F.count(F.lit(1)).alias("players"),
                          F.count_if(F.col("label") == 1).alias("cheaters")).first()
        auc = model = None
        if counts["players"] > 0:
            model = fit_model("boosted_trees", wide)
            save_model(model, warehouse, f"boosted_trees_monthly/as_of={as_of.isoformat()}")
            scored = held_out_scores(model, wide, "boosted_trees")
            auc = V.roc_auc(V.score_points(scored.select("label", F.col("probability").alias("score")))) \
                .first()["auc"]
        return MonthlyVersion(as_of, int(counts["players"]), int(counts["cheaters"]), auc, model)

    # Month versions are independent fits, submitted side by side (a few per run).
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(months)))) as pool:
        return list(pool.map(version, months))


def monthly_retraining(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the boosted model at each month end on the trailing 90 days; keep every version."""
    rows = [(v.as_of, v.players, v.cheaters, v.held_out_auc) for v in monthly_versions(matches(spark, root), Warehouse(spark))]
    return spark.createDataFrame(rows, "as_of date, players long, cheaters long, held_out_auc double")


def audited(version: MonthlyVersion, match_rows: DataFrame) -> tuple | None:
    """Recall, false-positive rate and ROC AUC of a version on the labelled matches of the month after it.

    None if that month has none. Features and their statistics come from that month alone.
    """
    day = F.lit(version.as_of)
    month = match_rows.where((F.col("match_date") > day) & (F.col("match_date") <= F.last_day(F.date_add(day, 1))) & F.col("is_cheater").isNotNull())
    engineered = materialize(FT.engineer(materialize(FT.player_features_last_n(month, 10))))
    if version.model is None or engineered.isEmpty():
        return None
    scored = materialize(M.score(version.model, M.wide_features(M.feature_matrix(engineered)), "boosted_trees"))
    cheats, hit = F.col("label") == 1, F.col("probability") > 0.5
    share = lambda group: F.try_divide(F.count_if(group & hit), F.count_if(group))
    found = scored.agg(F.count("*"), F.count_if(cheats), share(cheats), share(~cheats)).first()
    auc = V.roc_auc(V.score_points(scored.select("label", F.col("probability").alias("score")))).first()["auc"]
    return (version.as_of, *found, auc)


def monthly_model_audit(spark: SparkSession, root: str) -> DataFrame:
    """Judge each monthly model version on the month after its training."""
    match_rows = matches(spark, root)
    rows = [audited(v, match_rows) for v in monthly_versions(match_rows, Warehouse(spark))]
    return spark.createDataFrame([r for r in rows if r], "as_of date, players long, cheaters long, recall double, "
                                 "false_positive_rate double, roc_auc double")


def streaming_player_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Keep player cheat probabilities current as match uploads stream in.

    A warehouse without saved models gets them from the stored matches first.
    """
    from gamepulse.streaming.matches import rescore_players
    wh = Warehouse(spark)
    model_set = saved_or_new_model_set(spark, root, wh)
    return rescore_players(spark, root, load_model(wh, "boosted_trees", model_set),
                           spark.read.parquet(f"{model_set}/population_stats"), model_set)


def model_classification_reports(spark: SparkSession, root: str) -> DataFrame:
    """Held-out per-class precision, recall, F1 and support of each cheat model."""
    s = _all_held_out(spark, root).select(
        "model", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    return V.classification_report(V.confusion_matrix(s, ["model"]), ["model"])


def _held_out_points(spark: SparkSession, root: str) -> DataFrame:
    s = _all_held_out(spark, root)
    return V.score_points(s.select("model", "label", F.col("probability").alias("score")), ["model"])


def model_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ROC curve points of each cheat model."""
    return V.roc_curve(_held_out_points(spark, root), ["model"])


def model_pr_curves(spark: SparkSession, root: str) -> DataFrame:
    """Held-out precision-recall curve of each cheat model, with its average precision."""
    pts = materialize(_held_out_points(spark, root))
    ap = V.average_precision(pts, ["model"])
    return V.pr_curve(pts, ["model"]).join(ap, "model", "left")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One row per cheat model: held-out cheater precision, recall, F1 and ROC AUC at 4 decimals."""
    q = held_out_quality(_all_held_out(spark, root))
    return q.select("model", *[F.bround(c, 4).alias(c) for c in ["precision", "recall", "f1", "roc_auc"]])
