"""Sketch-based queries stay within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.plans import anticheat as A
from gamepulse.plans import economy as EJ
from tests.conftest import data_dir


def test_approx_dau_within_five_percent_and_exact_when_small(spark):
    root = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in EJ.daily_active_users(spark, root).collect()}
    approx = {r[0]: r[1] for r in EJ.approx_daily_active_users(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n <= 19:
            assert approx[day] == n
        assert abs(approx[day] - n) <= 0.05 * n
    again = {r[0]: r[1] for r in EJ.approx_daily_active_users(spark, root).collect()}
    assert again == approx


def _rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    v = np.sort(values)
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    return bool(len(ranks)) and bool(np.any(np.abs(ranks - q * n) <= 0.01 * n))


def test_approx_duration_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    vals = np.array([r[0] for r in E.positive_durations(E.session_durations(
        spark.read.parquet(f"{root}/sessions.parquet"))).collect()])
    for r in EJ.approx_session_duration_quantiles(spark, root).collect():
        assert _rank_ok(vals, r["q"], r["duration_min"])


def test_approx_match_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    m = spark.read.parquet(f"{root}/match_events.parquet").dropDuplicates(["match_id"]) \
        .where(F.col("is_cheater").isNotNull())
    got = A.approx_match_stat_quantiles(spark, root).collect()
    assert len(got) == 3 * 2 * 5
    for r in got:
        vals = np.array([float(x[0]) for x in m.where(F.col("is_cheater") == r["is_cheater"])
                        .select(r["column_name"]).dropna().collect()])
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["q"], r["value"])
