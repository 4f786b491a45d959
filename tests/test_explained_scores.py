"""Score explanations against all subsets of features; purchase predictions against a plain count of first weeks."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from gamepulse.operators.explanations import explained_scores
from gamepulse.plans.propensity import payer_propensity
from tests.conftest import data_dir

NAMES = ["a", "b", "c", "d", "e"]


def test_contributions_are_shapley_values(spark):
    # Made-up players; "e" plays no part in the label, and two of the explained ones miss values.
    draw = np.random.default_rng(3).integers(0, 8, (300, 5)).astype(float)
    label = ((draw[:, 0] > 4) ^ (draw[:, 1] * draw[:, 2] > 12) | (draw[:, 3] > 6)).astype(int)
    assemble = VectorAssembler(inputCols=NAMES, outputCol="x")
    train = assemble.transform(spark.createDataFrame(pd.DataFrame(draw, columns=NAMES).assign(label=label)))
    model = GBTClassifier(featuresCol="x", maxIter=6, maxDepth=4, seed=1).fit(train)
    means = dict(zip(NAMES, draw.mean(axis=0).tolist()))
    players = [("p0", 1.0, 7.0, 3.0, 0.0, 2.0), ("p1", 7.0, None, 6.0, 7.0, 5.0), ("p2", *[None] * 5), ("p3", 5.0, 5.0, 5.0, 5.0, 5.0)]
    schema = "player_id string, " + ", ".join(f"{n} double" for n in NAMES)
    found = explained_scores(spark.createDataFrame(players, schema), model, means, NAMES).toPandas()

    subsets = [frozenset(s) for k in range(6) for s in combinations(range(5), k)]
    mixed = [(p[0], i, *[p[f + 1] if f in s and p[f + 1] is not None else means[n] for f, n in enumerate(NAMES)])
             for p in players for i, s in enumerate(subsets)]
    scored = model.transform(assemble.transform(spark.createDataFrame(mixed, "player_id string, subset int, " + schema.split(", ", 1)[1])))
    score = {(r.player_id, subsets[r.subset]): 2 * r.rawPrediction[1] for r in scored.select("player_id", "subset", "rawPrediction").collect()}
    assert len(found) == 20
    for player, rows in found.groupby("player_id"):
        own = dict(zip(rows.feature, rows.contribution))
        for f, name in enumerate(NAMES):
            wanted = sum((score[player, s | {f}] - score[player, s]) / (5 * comb(4, len(s))) for s in subsets if f not in s)
            assert own[name] == pytest.approx(wanted, abs=1e-9)
        assert rows.baseline.tolist() == pytest.approx([score[player, frozenset()]] * 5)
        assert rows.log_odds.tolist() == pytest.approx([score[player, frozenset(range(5))]] * 5)
        ordered = rows.sort_values("rank")
        assert ordered["rank"].tolist() == [1, 2, 3, 4, 5] and ordered.contribution.is_monotonic_decreasing
    assert found[found.player_id == "p2"].value.isna().all() and (found[found.player_id == "p2"].contribution == 0).all()
    assert found[found.player_id == "p2"].sort_values("rank").feature.tolist() == NAMES


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_later_purchases_are_predicted_from_first_weeks(spark, folder):
    found = payer_propensity(spark, data_dir(folder)).toPandas().set_index("user_id").sort_index()
    read = lambda name: pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")
    users, sessions, events = read("users"), read("sessions").drop_duplicates("session_id"), read("economy_events").drop_duplicates("event_id")
    last = events.event_ts.max().normalize()
    users = users.assign(installed=pd.to_datetime(users.install_date)).set_index("user_id")
    users = users[users.installed <= last - pd.Timedelta(days=6)]

    def days(rows, column):
        known = rows[rows.user_id.isin(users.index)]
        return known.assign(day=(known[column].dt.normalize() - known.user_id.map(users.installed)).dt.days)

    started, happened = days(sessions, "session_start_ts"), days(events, "event_ts")
    started, bought = started[started.day.between(0, 6)], happened[happened.event_type == "iap_purchase"]
    spent = happened[(happened.event_type == "spend_soft") & happened.day.between(0, 6)]
    per_user = {"sessions": started.groupby("user_id").size(), "active_days": started.groupby("user_id").day.nunique(),
                "soft_spends": spent.groupby("user_id").size(), "purchases": bought[bought.day.between(0, 6)].groupby("user_id").size()}
    assert found.index.tolist() == sorted(users.index)
    for name, counts in per_user.items():
        assert found[name].tolist() == counts.reindex(found.index, fill_value=0).tolist(), name
    later = found.index.isin(bought[bought.day.between(7, 29)].user_id).astype(float)
    old = (users.installed + pd.Timedelta(days=29) <= last).reindex(found.index)
    assert found.label.fillna(-1).tolist() == np.where(old, later, -1).tolist()
    assert found.in_test.notna().tolist() == old.tolist() and found.in_test.sum() == -(-old.sum() // 5)
    assert found.propensity.between(0, 1).all()

    train = found[found.in_test == False]
    if train.label.sum() >= 20:
        assert train.propensity.mean() == pytest.approx(train.label.mean(), rel=0.1)
    labelled = found[old.to_numpy()]
    buyers = labelled.label == 1
    if buyers.sum() >= 100:
        ranks = labelled.propensity.rank()
        auc = (ranks[buyers].sum() - buyers.sum() * (buyers.sum() + 1) / 2) / (buyers.sum() * (~buyers).sum())
        print("AUC", auc, buyers.sum())
        assert auc >= 0.6
