"""Feeds stored as folders, null users, published views and edge cases of uploads and curves."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.operators import evaluation as V
from gamepulse.operators.uploads import parse_upload_lines
from gamepulse.plans.ingest import refresh_economy_kpis
from gamepulse.sources.schemas import ECONOMY_EVENTS
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse
from gamepulse.streaming.economy import streaming_daily_active_users, streaming_daily_revenue
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_read_feeds_stored_as_folders(spark, tmp_path):
    sessions = read_table(spark, data_dir("odd"), "sessions")
    sessions.repartition(3).write.parquet(f"{tmp_path}/sessions.parquet")
    found = streaming_daily_active_users(spark, str(tmp_path))
    assert rows_of(found) == rows_of(E.daily_active_users(sessions).select("activity_date", "dau")) != []


def test_live_revenue_counts_purchases_without_a_user_once(spark, tmp_path):
    names = [f.name for f in ECONOMY_EVENTS.fields]
    known = {"event_ts": dt.datetime(2024, 1, 5, 12), "event_type": "iap_purchase"}
    for part, sales in enumerate([[("a", "2.00")], [("b", "5.00"), ("c", "1.00")]]):
        events = [tuple({**known, "event_id": i, "revenue_usd": Decimal(r)}.get(n) for n in names) for i, r in sales]
        spark.createDataFrame(events, ECONOMY_EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/economy_events.parquet")
        found = streaming_daily_revenue(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 5), Decimal("8.00"), 0)]


def test_revenue_view_equals_daily_revenue(spark, tmp_path):
    root = data_dir("odd")
    refresh_economy_kpis(spark, root, Warehouse(spark, str(tmp_path)))
    view = spark.sql("SELECT revenue_date, total_revenue, payers FROM curated.v_daily_revenue")
    wanted = E.daily_revenue(read_table(spark, root, "economy_events")).select(view.columns)
    assert rows_of(view) == rows_of(wanted) != []


def test_average_precision_is_null_without_positives(spark):
    scored = spark.createDataFrame([(0, 0.2), (0, 0.7)], "label int, score double")
    assert [r.ap for r in V.average_precision(V.score_points(scored)).collect()] == [None]


def test_only_one_trailing_carriage_return_is_dropped(spark):
    line = "m1,p1,2025-01-05,1,2,3,0.5,0.5,200.0,10,100,5.0,600,True"
    rows = [(1, i, "f.csv", line + end, dt.datetime(2025, 2, 1)) for i, end in enumerate(["", "\r", "\r\n", "x\r"], start=2)]
    uploads = spark.createDataFrame(rows, "upload_id long, line_no int, file_name string, line string, uploaded_at timestamp_ntz")
    found = {r.line_no: r.reason for r in parse_upload_lines(uploads).select("line_no", F.col("reason")).collect()}
    assert found[2] is None and found[3] is None and found[4] == found[5] == "bad_boolean"
