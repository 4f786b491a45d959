"""Balances, streaks, shifts, groups, stored features and CSV feeds on small made-up rows."""

import datetime as dt
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators.anomalies import anomaly_scores
from gamepulse.operators.balances import depletions, running_balances
from gamepulse.operators.cases import longest_streaks
from gamepulse.operators.clusters import clustered
from gamepulse.operators.features import player_features_all
from gamepulse.operators.shifts import weekly_shifts
from gamepulse.plans import anticheat, ingest
from gamepulse.sources.csv_feeds import read_csv_feed, write_csv_feed
from gamepulse.sources.schemas import MATCH_COLUMNS, MATCH_EVENTS, SCHEMAS
from gamepulse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_balances_carry_over_slices(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"e{i:04d}", rng.choice(["hot", "hot", "hot", "a", "b", None]), start + dt.timedelta(minutes=rng.randrange(600)),
             "itm", rng.choice([None, 5, 10, -5, -20, -1, 0])) for i in range(1500)]
    rows += rows[:40] + [("late", "hot", None, None, 5)]
    wanted, balance = {}, {}
    for event, user, at, _, change in sorted({r for r in rows if r[1] and r[2]}, key=lambda r: (r[1], r[2], r[0])):
        before = balance.get(user, 0)
        balance[user] = before + (change or 0)
        wanted[event] = (before, balance[user])
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_ts timestamp_ntz, item_id string, soft_delta int").repartition(5)
    for unit in ("minute", "hour", "year"):
        found = running_balances(events, unit).collect()
        assert {r.event_id: (r.balance_before, r.balance_after) for r in found} == wanted and len(found) == len(wanted)
    assert {r.event_id for r in depletions(running_balances(events)).collect()} == {e for e, (a, b) in wanted.items() if a > 0 >= b}


@pytest.mark.parametrize("slice_rows", [1, 3, 7, 1000])
def test_streaks_run_on_across_slices(spark, slice_rows):
    rng = random.Random(slice_rows)
    day = dt.date(2025, 1, 1)
    rows = [(f"m{i:03d}", p, day + dt.timedelta(days=rng.randrange(9)), share > rng.random())
            for p, share in (("often", 0.8), ("rarely", 0.2), ("always", 1), ("never", -1)) for i in range(60)]
    wanted = {}
    for player in {r[1] for r in rows}:
        own = sorted(sorted((r for r in rows if r[1] == player), key=lambda r: r[0], reverse=True), key=lambda r: r[2])
        wanted[player] = max((len(list(g)) for flagged, g in groupby(own, key=lambda r: r[3]) if flagged), default=0)
    flags = spark.createDataFrame(rows, "match_id string, player_id string, match_date date, flagged boolean").repartition(3)
    assert {r.player_id: r.longest_streak for r in longest_streaks(flags, slice_rows).collect()} == wanted


@pytest.mark.parametrize("range_values", [1, 10, 100_000])
def test_shifts_equal_the_largest_gap(spark, range_values):
    rng = random.Random(2)
    monday = dt.date(2025, 1, 6)
    rows = [(monday + dt.timedelta(days=7 * week + rng.randrange(7)), rng.randrange(-20, 60) + 5 * week if week != 4 else None,
             round(rng.random() / (1 + week), 2)) for week in (0, 1, 3, 4, 5) for _ in range(80)] + [(None, 1, 0.5)]
    found = weekly_shifts(spark.createDataFrame(rows, "day date, a int, b double").withColumn("b", F.col("b").cast("decimal(6,2)")), "day",
                          {"a": 0, "b": 2}, range_values).collect()
    assert len(found) == 8
    for r in found:
        column = 1 if r.statistic == "a" else 2
        weeks = [[x[column] for x in rows if x[0] and x[column] is not None and 0 <= (x[0] - monday).days - 7 * w < 7] for w in range(6)]
        at = (r.week_start - monday).days // 7
        new, old = weeks[at], weeks[{1: 0, 3: 1, 4: 3, 5: 4}[at]]
        gap = max(abs(np.mean([v <= x for v in new]) - np.mean([v <= x for v in old])) for x in new + old) if new and old else None
        assert (r.n, r.previous_n) == (len(new), len(old)) and r.shift == (None if gap is None else pytest.approx(gap))


def test_players_group_by_behaviour(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{g}_{i}", float(g * 10 + rng.normal()), float(g % 2 * 500 + rng.normal()) if i else None, 7.0) for g in range(4) for i in range(60)]
    players = spark.createDataFrame(rows, "player_id string, a double, b double, c double")
    found = clustered(players, "player_id", ["a", "b", "c"], k=4).collect()
    groups = {r.player_id: r.cluster for r in found}
    assert len(found) == 240 and sum(r.distance ** 2 for r in found) < 0.4 * 2 * 240
    assert all(len({groups[f"p{g}_{i}"] for i in range(1, 60)}) == 1 for g in range(4)) and len(set(groups.values())) == 4
    assert all(r.cluster_players == sum(c == r.cluster for c in groups.values()) for r in found)
    same = clustered(spark.createDataFrame([("x", 1.0), ("y", 1.0), ("z", None)], "player_id string, a double"), "player_id", ["a"]).collect()
    assert {(r.cluster, r.distance, r.cluster_players) for r in same} == {(0, 0.0, 3)}
    assert clustered(players.limit(0), "player_id", ["a"]).count() == 0


def match(match_id, player, kills):
    values = {"match_id": match_id, "player_id": player, "match_date": dt.date(2025, 1, 1), "kills": kills, "is_cheater": False}
    return tuple(values.get(c) for c in MATCH_COLUMNS)


def test_stored_features_follow_moved_matches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    base = spark.createDataFrame([match("1", "a", 4), match("2", "a", 6), match("3", "b", 1), match("4", "c", 9)], MATCH_EVENTS)
    uploads = spark.createDataFrame([match("2", "d", 6), match("3", "a", 2)], MATCH_EVENTS).selectExpr(
        "cast(1 as long) upload_id", "1 line_no", *MATCH_COLUMNS, "timestamp_ntz'2025-02-01 00:00:00' uploaded_at")
    warehouse.replace_table(player_features_all(base), "curated", ingest.FEATURE_TABLE)
    for _ in range(2):
        merged = ingest.merge_accepted(base, uploads, warehouse)
        found = ingest.refresh_player_features(base, merged, uploads, warehouse)
        assert {r.player_id: (r.matches_played, r.avg_kills) for r in found.collect()} == {"a": (2, 3.0), "c": (1, 9.0), "d": (1, 6.0)}


TEXTS = ["", None, " a ", 'x"y', "a,b", "l1\nl2", "l1\r\nl2", "r\r", "\\", 'a\\"b', '"', '""', "null", "é", "#x"]


def test_csv_feeds_keep_every_value(spark, tmp_path):
    rows = [(i, t, dt.datetime(2024, 1, 1, 3, 4, 5, i)) for i, t in enumerate(TEXTS)] + [(None, "x", None)]
    table = spark.createDataFrame(rows, "i int, t string, at timestamp_ntz")
    write_csv_feed(table, f"{tmp_path}/feed")
    assert sorted(map(repr, map(tuple, read_csv_feed(spark, f"{tmp_path}/feed", table.schema).collect()))) == sorted(map(repr, rows))


def test_economy_csv_load_stops_at_a_broken_line(spark, tmp_path):
    feeds = {"users": [("u1", None, " us", None, "", None)], "sessions": [("s1", "u1", dt.datetime(2024, 1, 1), None, 1)] * 2,
             "shop_items": [("itm_03", 'Hat, "red"\nnew', "Cosmetic", 1, 2, False)],
             "economy_events": [("e1", "u1", "s1", None, "spend_soft", "itm_03", -1, 0, None, None), ("e2", None, "s9", None, None, "ITM_03", None, None, None, None)]}
    for name, rows in feeds.items():
        columns = SCHEMAS[name].fieldNames()
        typed = spark.createDataFrame([tuple(map(lambda v: None if v is None else str(v), r)) for r in rows], ", ".join(f"{c} string" for c in columns))
        write_csv_feed(typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]), f"{tmp_path}/feeds/{name}.csv")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    found = {r.event_id: r for r in ingest.load_economy_csv(spark, f"{tmp_path}/feeds", warehouse).collect()}
    assert len(found) == 2 and found["e1"].item_name == 'Hat, "red"\nnew' and found["e1"].country == " us" and found["e1"].acquisition_channel in ("", None)
    assert found["e1"].session_start_ts == dt.datetime(2024, 1, 1) and found["e2"].item_name is None and found["e2"].country is None
    (tmp_path / "feeds" / "users.csv" / "part-broken.csv").write_text(",".join(SCHEMAS["users"].fieldNames()) + "\nu2,not a date,,,,\n")
    before = warehouse.versions("raw", "users_csv")
    with pytest.raises(ingest.BrokenFeed, match="users"):
        ingest.load_economy_csv(spark, f"{tmp_path}/feeds", warehouse)
    assert warehouse.versions("raw", "users_csv") == before


def test_unusual_rows_score_highest(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(a), float(b), None) for i, (a, b) in enumerate(rng.normal(size=(600, 2)))]
    rows += [(1000, 9.0, -9.0, None), (1001, None, None, None)]
    schema = "id long, a double, b double, empty double"
    scores = {r.id: r.anomaly_score for r in anomaly_scores(spark.createDataFrame(rows, schema), "id", ["a", "b", "empty"]).collect()}
    assert len(scores) == 602 and max(scores, key=scores.get) == 1000 and scores[1000] > 0.7
    assert scores[1001] < 0.5 and np.median(list(scores.values())) < 0.5
    alike = anomaly_scores(spark.createDataFrame([(1, 2.0), (2, 2.0)], "id long, a double"), "id", ["a"]).collect()
    assert [r.anomaly_score for r in alike] == [0.5, 0.5]
    for few in ([], [(1, 2.0)]):
        assert [r.anomaly_score for r in anomaly_scores(spark.createDataFrame(few, "id long, a double"), "id", ["a"]).collect()] == [None] * len(few)


def test_cheaters_are_unusual(spark):
    root = data_dir("sf0.1")
    flags = anticheat.player_features_last10(spark, root).where("cheater_flag is not null").select("player_id", F.col("cheater_flag").cast("int").alias("flag"))
    found = anticheat.player_anomaly_scores(spark, root).join(flags, "player_id").toPandas()
    ranks, cheats = found.anomaly_score.rank(), found.flag == 1
    auc = (ranks[cheats].sum() - cheats.sum() * (cheats.sum() + 1) / 2) / (cheats.sum() * (~cheats).sum())
    assert cheats.sum() >= 20 and auc >= 0.85
