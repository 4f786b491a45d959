"""Cheat classifiers with MLlib: feature matrix, exact stratified split, weights, pipelines.

Every fitted pipeline carries its own preprocessing (fill values, scaling
constants) so a saved model scores new rows exactly as it scored during
training. Training data is per-player (already aggregated), so it is far
smaller than the match feed; only model parameters and one-row statistics
reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.quantiles import smallest_k

#: Model features in the order the classifiers see them (reaction before headshot here).
MODEL_FEATURES = ["avg_kills", "avg_deaths", "kd_ratio", "avg_accuracy", "avg_headshot_rate",
                  "avg_reaction_time_ms", "avg_damage_dealt", "matches_played", "stddev_accuracy",
                  "stddev_reaction_time_ms", "accuracy_z_score", "reaction_z_score", "headshot_z_score",
                  "suspicion_score", "consistency_flag"]

MODEL_NAMES = ["logistic_regression", "random_forest", "boosted_trees"]


def feature_matrix(engineered: DataFrame) -> DataFrame:
    """Labelled players: ``player_id, features array<double> (15, nulls kept), label``."""
    arr = F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES])
    return engineered.where(F.col("cheater_flag").isNotNull()).select(
        "player_id", arr.alias("features"), F.col("cheater_flag").cast("int").alias("label"))


def stratified_split(fm: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact class-proportional hold-out: ``player_id, label, in_test``.

    The test set has ``ceil(test_fraction * n)`` players; each class gets
    ``floor(n_class * test / n)`` and leftover places go to the largest
    remainders. Within a class the players with the smallest seeded hash of
    their id are held out, so the split depends only on ids, labels and seed,
    not on row order or partitioning.
    """
    counts = fm.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    # Quotas come from windows over the per-class counts (one row per class).
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("n_c").over(everything)
    q = counts.select("label", "n_c", total.alias("_n"))
    q = q.withColumn("_test", F.ceil(F.lit(test_fraction).cast("decimal(10,6)") * F.col("_n")).cast("long"))
    q = q.withColumn("_base", F.floor(F.col("n_c") * F.col("_test") / F.col("_n")).cast("long"))
    q = q.withColumn("_rem", F.col("n_c") * F.col("_test") - F.col("_base") * F.col("_n"))
    q = q.withColumn("_left", F.col("_test") - F.sum("_base").over(everything))
    # Leftover places go to the classes with the largest remainders (ties by label).
    w = Window.orderBy(F.col("_rem").desc(), F.col("label")).rowsBetween(Window.unboundedPreceding, 0)
    quotas = q.select("label", (F.col("_base") + F.when(F.count(F.lit(1)).over(w) <= F.col("_left"), 1)
                                .otherwise(0)).cast("long").alias("k"))
    hashed = fm.select("player_id", "label", F.xxhash64(F.lit(seed), F.col("player_id")).alias("_h"))
    marked = smallest_k(hashed, ["label"], "_h", "player_id", quotas)
    return marked.select("player_id", "label", F.col("selected").alias("in_test"))


def class_weights(split: DataFrame) -> DataFrame:
    """Per label: training count, balanced weight ``n / (2 n_label)`` and positive ratio."""
    train = split.where(~F.col("in_test"))
    a = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n0"),
                  F.count_if(F.col("label") == 1).alias("n1"))
    rows = F.array(F.struct(F.lit(0).alias("label"), F.col("n0").alias("n_train")),
                   F.struct(F.lit(1).alias("label"), F.col("n1").alias("n_train")))
    x = a.select("n", "n0", "n1", F.explode(rows).alias("_r")).select("n", "n0", "n1", "_r.*")
    balanced = F.when(F.col("n_train") > 0, F.col("n") / (F.lit(2.0) * F.col("n_train")))
    pos = F.when(F.col("label") == 0, F.lit(1.0)).otherwise(
        F.when(F.col("n1") > 0, F.col("n0") / F.col("n1")))
    return x.select(F.col("label").cast("int").alias("label"), F.col("n_train").cast("long").alias("n_train"),
                    balanced.cast("double").alias("balanced"), pos.cast("double").alias("pos_ratio"))


def wide_features(fm: DataFrame) -> DataFrame:
    """Feature array as one nullable double column per feature."""
    return fm.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(MODEL_FEATURES)])


def training_stats(train_wide: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population deviation of each feature over non-null values."""
    aggs = []
    for c in MODEL_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train_wide.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in MODEL_FEATURES}


def standardized_long(fm_split: DataFrame) -> DataFrame:
    """One row per player and feature: raw value and value scaled by training statistics."""
    wide = wide_features(fm_split)
    train = wide.where(~F.col("in_test"))
    aggs = []
    for c in MODEL_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    st = train.agg(*aggs)
    packed = st.select(F.struct(*st.columns).alias("s")).scalar()
    cells = []
    for c in MODEL_FEATURES:
        m = packed[f"m_{c}"]
        s = packed[f"s_{c}"]
        sd = F.when(s == 0, F.lit(1.0)).otherwise(s)
        cells.append(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"),
                              ((F.col(c) - m) / sd).alias("scaled")))
    return wide.select("player_id", "in_test", F.explode(F.array(*cells)).alias("_x")).select(
        "player_id", "in_test", "_x.feature", "_x.value", "_x.scaled")


def _num(v: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v))


def preprocess_stage(stats: dict[str, tuple[float | None, float | None]], scale: bool) -> SQLTransformer:
    """Fill missing features with training means (and optionally standardize) in SQL.

    The constants are baked into the statement, so they are saved with the model.
    Standardized features use the population deviation (1 when it is 0); a
    missing value becomes the mean, i.e. 0 after scaling.
    """
    exprs = []
    for c in MODEL_FEATURES:
        m, s = stats[c]
        mean = 0.0 if m is None else m
        if scale:
            sd = 1.0 if not s else s
            exprs.append(f"coalesce(({c} - {_num(mean)}) / {_num(sd)}, 0.0) AS x_{c}")
        else:
            exprs.append(f"coalesce({c}, {_num(mean)}) AS x_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"x_{c}" for c in MODEL_FEATURES], outputCol="fvec")


def weighted(train_wide: DataFrame, weights: DataFrame, scheme: str) -> DataFrame:
    """Attach a training weight column ``w`` from the class-weight table (a two-row broadcast)."""
    w = weights.select("label", F.col(scheme).alias("w"))
    return train_wide.join(F.broadcast(w), "label", "left").fillna({"w": 1.0})


def fit_logistic(train: DataFrame, stats, max_iter: int = 1000) -> PipelineModel:
    """Class-balanced L2 logistic regression on standardized features (C = 1).

    MLlib minimises the weight-averaged log loss plus ``regParam/2 * ||b||^2``;
    C = 1 on the weighted-sum loss corresponds to ``regParam = 1 / sum(weights)``.
    """
    total_w = train.agg(F.sum("w")).first()[0] or 1.0
    lr = LogisticRegression(featuresCol="fvec", labelCol="label", weightCol="w", maxIter=max_iter,
                            regParam=1.0 / total_w, elasticNetParam=0.0, standardization=False,
                            tol=1e-8)
    return Pipeline(stages=[preprocess_stage(stats, True), _assembler(), lr]).fit(train)


def fit_random_forest(train: DataFrame, stats, trees: int = 100, seed: int = 42,
                      max_depth: int = 16) -> PipelineModel:
    """Class-balanced forest: Gini, bootstrap, 3 of 15 features per split."""
    rf = RandomForestClassifier(featuresCol="fvec", labelCol="label", weightCol="w", numTrees=trees,
                                impurity="gini", bootstrap=True, featureSubsetStrategy="3",
                                maxDepth=max_depth, seed=seed, subsamplingRate=1.0)
    return Pipeline(stages=[preprocess_stage(stats, False), _assembler(), rf]).fit(train)


def fit_boosted_trees(train: DataFrame, stats, rounds: int = 100, depth: int = 6,
                      step: float = 0.3, seed: int = 42) -> PipelineModel:
    """Gradient-boosted trees on log loss with positives up-weighted by negatives/positives."""
    gbt = GBTClassifier(featuresCol="fvec", labelCol="label", weightCol="w", maxIter=rounds,
                        maxDepth=depth, stepSize=step, seed=seed, lossType="logistic")
    return Pipeline(stages=[preprocess_stage(stats, False), _assembler(), gbt]).fit(train)


def score(model: PipelineModel, wide: DataFrame, name: str, keep: Sequence[str] = ("player_id", "label")) -> DataFrame:
    """``model, keep..., probability, prediction`` (prediction = probability > 0.5)."""
    out = model.transform(wide)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(F.lit(name).alias("model"), *keep, p.alias("probability"),
                      F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def importances(model: PipelineModel, name: str, spark) -> DataFrame:
    """Normalised importances of a tree model's 15 features, ranked, top three marked."""
    vec = model.stages[-1].featureImportances.toArray()
    total = float(sum(vec)) or 1.0
    rows = [(name, c, float(v) / total, i) for i, (c, v) in enumerate(zip(MODEL_FEATURES, vec))]
    df = spark.createDataFrame(rows, "model string, feature string, importance double, _ord int")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("_ord"))
    r = F.row_number().over(w)
    return df.select("model", "feature", "importance", r.cast("int").alias("rank"), (r <= 3).alias("top3"))
