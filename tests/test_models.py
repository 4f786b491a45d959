"""Cheat-model pipeline: exact split, weights, persistence, importances and live re-scoring."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gamepulse.operators import features as FT
from gamepulse.operators import models as M
from gamepulse.plans import ingest as IJ
from gamepulse.plans import models as MJ
from gamepulse.sources.schemas import MATCH_COLUMNS, SCHEMAS
from gamepulse.sources.warehouse import Warehouse
from gamepulse.streaming import matches as MS
from tests.conftest import data_dir
from tests.test_streaming import write_parts


def test_split_sizes_and_weights(spark):
    # 800 made-up players: 760 legitimate, 40 cheaters.
    rows = [(f"P{i:05d}", [0.0] * 15, 1 if i < 40 else 0) for i in range(800)]
    fm = spark.createDataFrame(rows, "player_id string, features array<double>, label int")
    split = M.stratified_split(fm)
    counts = {(r["label"], r["in_test"]): r["n"] for r in
              split.groupBy("label", "in_test").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts[(0, True)] == 152 and counts[(1, True)] == 8
    again = M.stratified_split(fm.repartition(5).orderBy(F.rand(1)))
    assert sorted(r["player_id"] for r in split.where("in_test").collect()) == \
        sorted(r["player_id"] for r in again.where("in_test").collect())
    w = {r["label"]: r for r in M.class_weights(split).collect()}
    assert w[1]["pos_ratio"] == 19.0 and w[0]["pos_ratio"] == 1.0
    assert w[1]["balanced"] == pytest.approx(10.0) and w[0]["balanced"] == pytest.approx(640 / 1216)


def test_training_rows_are_dealt_over_several_tasks(spark):
    # 12,000 made-up players: few bytes, but enough rows for two tasks.
    n = F.col("id")
    players = spark.range(12_000).select(F.format_string("P%05d", n).alias("player_id"), (n % 20 == 0).cast("int").alias("cheater_flag"),
                                         *[(n % (i + 2)).cast("double").alias(c) for i, c in enumerate(M.MODEL_FEATURES)])
    wide = MJ.prepared(players)
    sizes = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 2 and min(sizes) > 5_000
    assert wide.select("player_id").distinct().count() == 12_000 and wide.where("in_test").count() == 2_400


@pytest.fixture(scope="module")
def trained(spark):
    wh = Warehouse(spark)
    quality = MJ.train_cheat_models(spark, data_dir("odd"), wh)
    return wh, quality.collect()


def test_training_reports_three_models(trained):
    _, quality = trained
    assert [r["model"] for r in quality] == M.MODEL_NAMES
    for r in quality:
        assert 0.0 <= r["roc_auc"] <= 1.0


def test_saved_model_scores_the_same_after_reload(spark, trained):
    wh, _ = trained
    eng = FT.engineer(FT.player_features_last_n(spark.read.parquet(
        os.path.join(data_dir("odd"), "match_events.parquet")), 10))
    before = {r["player_id"]: r["probability"]
              for r in MJ.score_players(spark, eng, wh, ("boosted_trees",)).collect()}
    reloaded = MJ.load_model(wh, "boosted_trees")
    wide = M.wide_features(eng.select("player_id", F.col("cheater_flag").alias("label"),
                                      F.array(*[F.col(c).cast("double") for c in M.MODEL_FEATURES])
                                      .alias("features")))
    after = {r["player_id"]: r["probability"] for r in M.score(reloaded, wide, "b").collect()}
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in before.values())


def test_missing_model_fails_clearly(spark, tmp_path):
    with pytest.raises(MJ.ModelMissing):
        MJ.load_model(Warehouse(spark, str(tmp_path)), "boosted_trees")


@pytest.fixture()
def fresh(spark, tmp_path):
    """A feed of made-up matches and uploads, and a warehouse in which nothing was trained."""
    def save(name, rows):
        fields = SCHEMAS[name].fields
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).select(*[f.name for f in fields]).toArrow(), f"{tmp_path}/{name}.parquet")

    # Every fourth of 40 players cheats, with high accuracy and fast reactions.
    match = lambda p, day: (f"m{p}-{day}", f"p{p}", dt.date(2025, 1, day), 9, 3, 1, Decimal("0.3") + Decimal("0.5") * (p % 4 == 0),
                            Decimal("0.7"), Decimal(90 if p % 4 == 0 else 250), 100, 900 + p, Decimal("5"), 600, p % 4 == 0)
    save("match_events", [match(p, day) for p in range(40) for day in (1, 2)])
    lines = [",".join(MATCH_COLUMNS), ",".join(map(str, match(40, 3)))]
    save("match_uploads", [(1, "matches.csv", i + 1, line, dt.datetime(2025, 2, 1)) for i, line in enumerate(lines)])
    before = spark.conf.get("spark.gamepulse.warehouse", None)
    spark.conf.set("spark.gamepulse.warehouse", str(tmp_path / "warehouse"))
    yield str(tmp_path)
    spark.conf.unset("spark.gamepulse.warehouse") if before is None else spark.conf.set("spark.gamepulse.warehouse", before)


def test_live_rescore_trains_where_no_model_was_saved(spark, fresh):
    live = {r.player_id: r.prediction for r in MJ.streaming_player_rescore(spark, fresh).collect()}
    assert live == {f"p{p}": int(p % 4 == 0) for p in range(41)}


def test_tiers_train_where_no_model_was_saved(spark, fresh):
    with pytest.raises(MJ.ModelMissing):
        MJ.cheat_model_scoring(spark, fresh)
    tiers = {r.player_id: r.tier for r in MJ.escalation_tiers(spark, fresh).collect()}
    assert tiers == {f"p{p}": "none" if p % 4 else "ban_candidate" for p in range(40)}
    used = MJ.latest_model_set(Warehouse(spark))
    MJ.escalation_tiers(spark, fresh).count()
    assert MJ.latest_model_set(Warehouse(spark)) == used


def test_importances_sum_to_one(spark):
    got = MJ.feature_importances(spark, data_dir("odd")).collect()
    for model in ("random_forest", "boosted_trees"):
        vals = [r["importance"] for r in got if r["model"] == model]
        assert len(vals) == 15 and sum(vals) == pytest.approx(1.0, abs=1e-9)
        assert sum(r["top3"] for r in got if r["model"] == model) == 3


def test_live_rescore_equals_scoring_final_table(spark, trained, tmp_path):
    wh, _ = trained
    odd, feed = data_dir("odd"), str(tmp_path)
    pq.write_table(pq.read_table(os.path.join(odd, "match_events.parquet")),
                   os.path.join(feed, "match_events.parquet"))
    write_parts(odd, "match_uploads", feed, range(0, 1), 2, sort_by="uploaded_at")
    MJ.streaming_player_rescore(spark, feed).count()
    write_parts(odd, "match_uploads", feed, range(1, 2), 2, sort_by="uploaded_at")
    live = {r["player_id"]: (r["probability"], r["prediction"])
            for r in MJ.streaming_player_rescore(spark, feed).collect()}
    final = IJ.match_events_upsert(spark, odd)
    stats = spark.read.parquet(f"{MJ.latest_model_set(wh)}/population_stats")
    batch = MS.score_players_from_matches(final, None, MJ.load_model(wh, "boosted_trees"), stats)
    want = {r["player_id"]: (r["probability"], r["prediction"]) for r in batch.collect()}
    assert set(live) == set(want)
    for pid, (p, y) in want.items():
        assert live[pid][0] == pytest.approx(p, abs=1e-9) and live[pid][1] == y


def test_a_match_moved_to_another_player_rescores_both(spark, trained, tmp_path):
    # Made-up matches: "a" has two, "b" and "solo" one each. The upload gives one of "a" to "b" on another day,
    # and the only one of "solo" to "b" too.
    def match(name, player, day, accuracy):
        return (name, player, dt.date(2025, 1, day), 9, 3, 1, Decimal(accuracy), Decimal("0.5"), Decimal("200"), 100, 900, Decimal("5"), 600, False)

    def save(name, rows):
        fields = SCHEMAS[name].fields
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).select(*[f.name for f in fields]).toArrow(), f"{tmp_path}/{name}.parquet")

    save("match_events", [match("m1", "a", 1, "0.9"), match("m2", "a", 2, "0.1"), match("m3", "b", 3, "0.2"), match("m4", "solo", 4, "0.3")])
    moved = [match("m1", "b", 9, "0.9"), match("m4", "b", 4, "0.3")]
    lines = [",".join(MATCH_COLUMNS), *[",".join(map(str, m)) for m in moved]]
    save("match_uploads", [(1, "matches.csv", i + 1, line, dt.datetime(2025, 2, 1)) for i, line in enumerate(lines)])
    wh, _ = trained
    live = {r.player_id: r.probability for r in MJ.streaming_player_rescore(spark, str(tmp_path)).collect()}
    final = spark.createDataFrame([match("m2", "a", 2, "0.1"), match("m3", "b", 3, "0.2"), *moved], SCHEMAS["match_events"])
    stats = spark.read.parquet(f"{MJ.latest_model_set(wh)}/population_stats")
    wanted = MS.score_players_from_matches(final, None, MJ.load_model(wh, "boosted_trees"), stats)
    assert live == pytest.approx({r.player_id: r.probability for r in wanted.collect()})
    assert set(live) == {"a", "b"}


def test_training_features_fall_back_to_the_csv_export(spark, tmp_path):
    from gamepulse.operators.features import FEATURES_LAST_N, ENGINEERED
    from gamepulse.plans.anticheat import build_player_features
    from gamepulse.sources.tables import read_table
    built = Warehouse(spark, str(tmp_path / "a"))
    csv = str(tmp_path / "features_csv")
    stored = build_player_features(read_table(spark, data_dir("odd"), "match_events"), built, csv)
    empty = Warehouse(spark, str(tmp_path / "b"))
    loaded = MJ.load_training_features(spark, empty, csv)
    cols = FEATURES_LAST_N + ENGINEERED
    assert sorted(map(tuple, loaded.select(*cols).collect()), key=str) == \
        sorted(map(tuple, stored.select(*cols).collect()), key=str)
    with pytest.raises(Exception):
        MJ.load_training_features(spark, empty, str(tmp_path / "nowhere"))


def test_features_keep_their_order_and_population_scale(spark):
    names = ["avg_kills", "avg_deaths", "kd_ratio", "avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms",
             "avg_damage_dealt", "matches_played", "stddev_accuracy", "stddev_reaction_time_ms", "accuracy_z_score",
             "reaction_z_score", "headshot_z_score", "suspicion_score", "consistency_flag"]
    # Made-up players: feature i of player p is 100 * p + i, so that every cell differs.
    rows = [(f"p{p}", p % 2 == 0, *[float(100 * p + i) for i in range(15)]) for p in range(3)]
    players = spark.createDataFrame(rows, "player_id string, cheater_flag boolean, " + ", ".join(f"{n} double" for n in names))
    matrix = M.feature_matrix(players.select("player_id", "cheater_flag", *reversed(names)))
    assert {r.player_id: r.features for r in matrix.collect()} == {r[0]: list(r[2:]) for r in rows}
    split = matrix.withColumn("in_test", F.col("player_id") == "p2")
    scaled = {(r.player_id, r.feature): r.scaled for r in M.standardized_long(split).collect()}
    # The training players are 100 apart: their population deviation is 50, the sample deviation 70.7.
    for name in names:
        assert [scaled[p, name] for p in ("p0", "p1", "p2")] == pytest.approx([-1, 1, 3])


@pytest.mark.parametrize("train", [MJ.train_logistic, MJ.train_random_forest])
def test_models_find_held_out_cheaters(spark, train):
    scored = train(spark, data_dir("sf0.1")).toPandas()
    cheats = scored.label == 1
    ranks = scored.probability.rank()
    auc = (ranks[cheats].sum() - cheats.sum() * (cheats.sum() + 1) / 2) / (cheats.sum() * (~cheats).sum())
    assert cheats.sum() >= 20 and auc >= 0.85 and (scored.prediction[cheats] == 1).mean() >= 0.6
