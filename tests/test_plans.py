"""Physical-plan checks: JVM-side expressions only, pushdown, and partitioned windows."""

import pytest

from gamepulse.plans import anticheat as A
from gamepulse.plans import economy as E
from gamepulse.plans import quality as Q
from tests.conftest import data_dir

PYTHON_NODES = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]

LAZY_JOBS = [E.daily_active_users, E.daily_revenue, E.daily_arpu_arppu, E.retention_cohorts, E.kpi_summary,
             E.revenue_by_segment, E.item_performance, E.offer_targets, E.session_duration_kde,
             E.session_duration_histogram, A.player_features_all, A.last_n_matches, A.player_features_last10,
             A.engineered_features, A.rolling_rule_flags, A.suspicion_trend, Q.key_violation_report,
             Q.orphan_reference_report, Q.match_contract_violations, Q.null_profile]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def window_partitions(df) -> list[str]:
    """The partition spec of every window operator in the physical plan (as text)."""
    import json
    nodes = json.loads(df._jdf.queryExecution().executedPlan().toJSON())
    found = []
    for node in nodes:
        if node.get("class", "").endswith(".WindowExec"):
            found.append(json.dumps(node.get("partitionSpec")))
    return found


@pytest.mark.parametrize("job", [A.last_n_matches, A.player_features_last10, A.rolling_rule_flags],
                         ids=["last_n_matches", "player_features_last10", "rolling_rule_flags"])
def test_player_windows_are_partitioned_by_player(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = job(spark, data_dir("sf0.001"))
        plan = plan_of(df)
        specs = window_partitions(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "hashpartitioning(player_id" in plan
    assert specs and all("player_id" in spec for spec in specs)


def test_latest_ten_limits_before_the_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(A.player_features_last10(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2  # partial (map side) and final
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(E.daily_revenue(spark, data_dir("sf0.001")))
    assert "EqualTo(event_type,iap_purchase)" in plan
    assert "soft_delta" not in plan and "txn_id" not in plan
