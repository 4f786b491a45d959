"""Small hand-worked cases with known answers (rows invented for the test)."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.operators import evaluation as V
from gamepulse.operators import features as FT
from gamepulse.operators import quality as Q
from gamepulse.sources.schemas import ECONOMY_EVENTS, MATCH_EVENTS, SESSIONS, USERS

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def economy(spark):
    # Four made-up users: a and b install on Jan 1, c and d on Jan 2; d never plays.
    users = spark.createDataFrame([("a", D(2024, 1, 1), None, None, None, None),
                                   ("b", D(2024, 1, 1), None, None, None, None),
                                   ("c", D(2024, 1, 2), None, None, None, None),
                                   ("d", D(2024, 1, 2), None, None, None, None)], USERS)
    starts = [("a", T(2024, 1, 1, 10)), ("a", T(2024, 1, 1, 20)), ("a", T(2024, 1, 2, 10)),
              ("a", T(2024, 1, 8, 10)), ("a", T(2024, 1, 31, 10)), ("b", T(2024, 1, 1, 23, 55)),
              ("c", T(2024, 1, 2, 23, 55))]
    sessions = spark.createDataFrame(
        [(f"s{i}", u, t, t + dt.timedelta(minutes=10), i) for i, (u, t) in enumerate(starts)], SESSIONS)
    events = spark.createDataFrame([
        ("e1", "a", "s0", T(2024, 1, 1, 10, 5), "spend_soft", "itm_01", -50, 0, Decimal("0.00"), None),
        ("e2", "a", "s0", T(2024, 1, 1, 10, 6), "iap_purchase", "itm_09", 0, 0, Decimal("2.00"), "t1"),
        ("e3", "a", "s1", T(2024, 1, 1, 20, 6), "iap_purchase", "itm_09", 0, 0, Decimal("3.00"), "t2"),
        ("e4", "c", "s6", T(2024, 1, 3, 0, 2), "iap_purchase", "itm_09", 0, 0, Decimal("4.00"), "t3"),
    ], ECONOMY_EVENTS)
    return users, sessions, events


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_daily_dau_and_revenue(economy):
    users, sessions, events = economy
    assert rows(E.daily_active_users(sessions), "activity_date") == [
        (D(2024, 1, 1), 2), (D(2024, 1, 2), 2), (D(2024, 1, 8), 1), (D(2024, 1, 31), 1)]
    assert rows(E.daily_revenue(events), "revenue_date") == [
        (D(2024, 1, 1), Decimal("5.00"), 1), (D(2024, 1, 3), Decimal("4.00"), 1)]


def test_arpu_drops_revenue_without_sessions(economy):
    users, sessions, events = economy
    arpu = E.daily_arpu_arppu(E.daily_active_users(sessions), E.daily_revenue(events))
    got = rows(arpu, "activity_date")
    assert got[0][-2:] == (2.5, 5.0)
    assert all(r[-2:] == (0.0, 0.0) for r in got[1:])
    assert D(2024, 1, 3) not in [r[0] for r in got]
    rolled = rows(E.rolling_dau(E.daily_active_users(sessions)), "activity_date")
    assert all(r[2] is None for r in rolled)


def test_retention_and_matrix(economy):
    users, sessions, _ = economy
    cohorts = E.retention_cohorts(users, sessions)
    got = rows(cohorts, "cohort_date")
    assert got[0][:5] == (D(2024, 1, 1), 2, 1, 1, 1) and got[0][5:] == (0.5, 0.5, 0.5)
    assert got[1][1:] == (2, 0, 0, 0, 0.0, 0.0, 0.0)
    assert len(rows(E.retention_matrix(cohorts), "cohort_date")) == 2


def test_funnel_and_summary(economy):
    users, sessions, events = economy
    funnel = E.funnel_dropoff(E.engagement_funnel(users, sessions, events))
    got = rows(funnel, "step_order")
    assert [r[2] for r in got] == [4, 3, 1, 2]
    assert [r[4] for r in got] == pytest.approx([0.0, 0.25, 2 / 3, -1.0])
    arpu = E.daily_arpu_arppu(E.daily_active_users(sessions), E.daily_revenue(events))
    summary = dict(rows(E.kpi_summary(arpu, E.retention_cohorts(users, sessions)), "metric"))
    assert summary["avg_dau"] == 1.5 and summary["total_revenue"] == 5.0
    assert summary["overall_arpu"] == pytest.approx(5 / 6)
    assert summary["overall_arppu"] == 5.0 and summary["payer_conversion"] == pytest.approx(1 / 6)
    assert summary["avg_d1_retention"] == 0.25
    conv = E.lifetime_payer_conversion(users, events).first()
    assert (conv["payers"], conv["total_users"], conv["rate"]) == (2, 4, 0.5)


def _matches(spark, rows_):
    return spark.createDataFrame(rows_, MATCH_EVENTS)


def _match(mid, player, date, kills, deaths, acc="0.5000", hs="0.2000", rt="200.0", cheat=False):
    return (mid, player, date, kills, deaths, 0, Decimal(acc), Decimal(hs), Decimal(rt), 100, 1000,
            Decimal("5.00"), 600, cheat)


def test_kd_ratio_rounds_exact_half_up(spark):
    kills = [4, 4, 4, 4, 4, 4, 4, 3, 3, 3]   # 37 kills
    deaths = [3, 3, 3, 3, 3, 3, 3, 3, 4, 4]  # 32 deaths
    m = _matches(spark, [_match(f"m{i}", "p", D(2025, 1, 1), k, d) for i, (k, d) in enumerate(zip(kills, deaths))]
                 + [_match("z", "q", D(2025, 1, 1), 5, 0)])
    got = {r["player_id"]: r["kd_ratio"] for r in FT.player_features_all(m).collect()}
    assert got == {"p": 1.1563, "q": None}


def test_last_ten_keeps_label_of_kept_rows_only(spark):
    ids = [f"{i:02d}" for i in range(1, 12)]
    m = _matches(spark, [_match(i, "p", D(2025, 1, 1), 1, 1, cheat=(i == "11")) for i in ids]
                 + [_match("01", "p", D(2025, 1, 1), 1, 1)])  # a re-loaded copy
    recent = FT.last_n_matches(m, 10)
    assert sorted(r["match_id"] for r in recent.collect()) == ids[:10]
    assert FT.player_features_all(m).first()["cheater_flag"] == 1
    assert FT.player_features_last_n(m, 10).first()["cheater_flag"] == 0


def test_one_match_player_has_null_deviations(spark):
    m = _matches(spark, [_match("x", "p", D(2025, 1, 1), 1, 1)])
    e = FT.engineer(FT.player_features_last_n(m, 10)).first()
    assert e["stddev_accuracy"] is None and e["consistency_flag"] == 0


def test_z_scores_use_population_deviation(spark):
    f = spark.createDataFrame([(str(i), v) for i, v in enumerate([1.0, 2.0, 3.0, None])],
                              "player_id string, avg_accuracy double")
    base = f.select("player_id", *[F.lit(None).cast("double").alias(c) if c != "avg_accuracy" else F.col(c)
                                   for c in FT.FEATURES_LAST_N if c != "player_id"])
    base = base.withColumn("matches_played", F.lit(1).cast("long")).withColumn("cheater_flag", F.lit(0))
    z = {r["player_id"]: r["accuracy_z_score"] for r in FT.engineer(base.select(*FT.FEATURES_LAST_N)).collect()}
    assert z["0"] == pytest.approx(-1.224745, abs=1e-6) and z["1"] == 0.0
    assert z["2"] == pytest.approx(1.224745, abs=1e-6) and z["3"] is None


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    assert [r["n"] for r in E.histogram(df, "v", 2).orderBy("bin").collect()] == [2, 3]
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    h = E.histogram(const, "v", 2).orderBy("bin").collect()
    assert (h[0]["lo"], h[-1]["hi"], sum(r["n"] for r in h)) == (6.5, 7.5, 2)


def test_binary_metrics_example(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.8), (0, 0.6), (0, 0.2), (0, 0.1)],
                                   "label int, score double")
    pred = scored.select(F.col("label").alias("actual"), (F.col("score") >= 0.5).cast("int").alias("predicted"))
    cm = {(r["actual"], r["predicted"]): r["n"] for r in V.confusion_matrix(pred).collect()}
    assert cm == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 2}
    f1 = V.positive_class_metrics(V.confusion_matrix(pred), digits=None).first()["f1"]
    assert f1 == pytest.approx(4 / 7)
    pts = V.score_points(scored)
    assert V.roc_auc(pts).first()["auc"] == pytest.approx(17 / 24)
    assert V.average_precision(pts).first()["ap"] == pytest.approx(0.7)


def test_orphans_ignore_null_references(spark):
    child = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    parent = spark.createDataFrame([("1",)], "k string")
    assert [tuple(r) for r in Q.orphan_rows(child, "k", parent, "k", "c").collect()] == [("c", "k", "2", 1)]


def test_round_half_even_summary(spark):
    ev = spark.createDataFrame([
        (f"e{i}", "u", "s", T(2024, 1, 1), "iap_purchase", None, 0, 0, Decimal(v), None)
        for i, v in enumerate(["0.99", "4.99", "4.99", "9.99"])], ECONOMY_EVENTS)
    s = E.iap_revenue_summary(ev).first()
    assert s["count"] == 4 and s["mean"] == 5.24 and s["p50"] == 4.99 and math.isclose(s["p25"], 3.99)


def test_rolling_rule_on_a_hot_player_matches_brute_force(spark):
    import random

    import pandas as pd
    rng = random.Random(5)
    rows_ = []
    # One made-up heavy player with many matches per day plus a light one.
    for i in range(2500):
        player = "hot" if i < 2400 else "light"
        day = D(2025, 1, 1) + dt.timedelta(days=rng.randrange(20))
        acc = Decimal(f"{rng.uniform(0.5, 0.9):.4f}")
        hs = None if rng.random() < 0.02 else Decimal(f"{rng.uniform(0.4, 0.8):.4f}")
        rt = Decimal(f"{rng.uniform(50, 150):.1f}")
        rows_.append(_match(f"M{rng.getrandbits(64):020d}", player, day, 1, 1, f"{acc}", f"{hs}" if hs else "0", f"{rt}"))
        if hs is None:
            r = list(rows_[-1])
            r[7] = None
            rows_[-1] = tuple(r)
    m = _matches(spark, rows_)
    got = {r["match_id"]: r for r in FT.rolling_rule_flags(m, 10, slice_rows=500).collect()}
    pdf = pd.DataFrame(rows_, columns=[f.name for f in MATCH_EVENTS.fields])
    pdf = pdf.sort_values(["player_id", "match_date", "match_id"], ascending=[True, True, False])
    for _, g in pdf.groupby("player_id"):
        acc = g["accuracy"].tolist()
        for i, mid in enumerate(g["match_id"]):
            win = [a for a in acc[max(0, i - 9): i + 1] if a is not None]
            want = float((sum(win) / len(win)).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP"))
            assert got[mid]["window_matches"] == min(i + 1, 10)
            assert got[mid]["mean_accuracy"] == want


def test_escalation_policies(spark):
    from gamepulse.operators import policy
    scored = spark.createDataFrame([("a", 0.95), ("b", 0.7), ("c", 0.35), ("d", 0.1), ("e", 0.1), ("f", 0.9)],
                                   "player_id string, probability double")
    hits = spark.createDataFrame([("e",)], "player_id string")
    three = {r["player_id"]: r["tier"] for r in policy.escalation_tiers(scored, hits).collect()}
    assert three == {"a": "ban_candidate", "b": "review", "c": "monitor", "d": "none", "e": "review",
                     "f": "ban_candidate"}
    two = {r["player_id"]: r["tier"] for r in policy.escalation_tiers(scored, hits, policy.TWO_TIER).collect()}
    assert two == {"a": "ban_candidate", "b": "review", "c": "review", "d": "none", "e": "review", "f": "review"}


def test_revenue_summary_of_no_purchases_is_one_empty_row(spark):
    ev = spark.createDataFrame([("e1", "u", "s", T(2024, 1, 1), "earn_soft", None, 10, 0, Decimal("0.00"), None)],
                               ECONOMY_EVENTS)
    rows_ = E.iap_revenue_summary(ev).collect()
    assert len(rows_) == 1 and rows_[0]["count"] == 0 and rows_[0]["mean"] is None and rows_[0]["p50"] is None
