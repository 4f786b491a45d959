"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.operators import evaluation as V
from gamepulse.operators import features as FT
from gamepulse.operators import models as M
from tests.conftest import data_dir


def shuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(parts))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def feeds(spark):
    root = data_dir("odd")
    return {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ["sessions", "economy_events", "match_events"]}


@pytest.mark.parametrize("build", [
    lambda f: E.daily_revenue(f["economy_events"]),
    lambda f: E.retention_cohorts(f["sessions"].select("user_id").distinct().withColumn(
        "install_date", F.lit("2024-01-01").cast("date")), f["sessions"]),
    lambda f: FT.player_features_last_n(f["match_events"], 10),
    lambda f: FT.rolling_rule_flags(f["match_events"], 10, slice_rows=50),
    lambda f: M.stratified_split(M.feature_matrix(FT.engineer(FT.player_features_last_n(f["match_events"], 10)))),
    lambda f: V.roc_curve(V.score_points(FT.engineer(FT.player_features_last_n(f["match_events"], 10))
                                        .where(F.col("cheater_flag").isNotNull() & F.col("suspicion_score").isNotNull())
                                        .select(F.col("cheater_flag").alias("label"),
                                                F.round("suspicion_score", 9).alias("score")))),
], ids=["daily_revenue", "retention", "last10", "rolling_chunked", "split", "roc"])
def test_same_result_for_any_partitioning(spark, feeds, build):
    one = {k: shuffled(v, 1) for k, v in feeds.items()}
    seven = {k: shuffled(v, 7) for k, v in feeds.items()}
    assert rows(build(one)) == rows(build(seven))
