"""Streaming jobs: a run stopped part-way and resumed equals the batch answer."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gamepulse.plans import economy as EJ
from gamepulse.plans import ingest as IJ
from gamepulse.plans.anticheat_sql import ROLLING_RULE_ALERTS_SQL
from gamepulse.sources.schemas import MATCH_EVENTS
from gamepulse.streaming import alerts as AS
from gamepulse.streaming import economy as ES
from gamepulse.streaming import matches as MS
from tests.conftest import data_dir
from tests.oracle import compare


def write_parts(src_root: str, name: str, dst: str, parts: range, total: int, sort_by: str | None = None):
    """Copy slices ``parts`` of a feed (cut into ``total`` slices) as separate Parquet files."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    size = -(-table.num_rows // total)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(dst, f"{name}_part{i:02d}.parquet"))


@pytest.fixture()
def feed_dir():
    return tempfile.mkdtemp(prefix="run-feed-")


@pytest.mark.parametrize("name,job,sql", [
    ("sessions", ES.streaming_daily_active_users, EJ.DAILY_ACTIVE_USERS_SQL),
    ("economy_events", ES.streaming_daily_revenue, EJ.DAILY_REVENUE_SQL),
    ("economy_events", ES.economy_event_stream_dedup, IJ.ECONOMY_EVENTS_DEDUP_SQL),
])
def test_restart_resumes_without_loss_or_repeats(spark, feed_dir, name, job, sql):
    odd = data_dir("odd")
    write_parts(odd, name, feed_dir, range(0, 2), 4)
    first = job(spark, feed_dir).count()
    assert first > 0
    write_parts(odd, name, feed_dir, range(2, 4), 4)
    compare(job(spark, feed_dir), sql, odd)
    compare(job(spark, feed_dir), sql, odd)  # a rerun with nothing new changes nothing


def test_upload_stream_restart_matches_batch_upsert(spark, feed_dir):
    odd = data_dir("odd")
    pq.write_table(pq.read_table(os.path.join(odd, "match_events.parquet")),
                   os.path.join(feed_dir, "match_events.parquet"))
    write_parts(odd, "match_uploads", feed_dir, range(0, 1), 3, sort_by="uploaded_at")
    MS.match_upload_stream_ingest(spark, feed_dir).count()
    write_parts(odd, "match_uploads", feed_dir, range(1, 3), 3, sort_by="uploaded_at")
    result = MS.match_upload_stream_ingest(spark, feed_dir)
    compare(result, IJ.MATCH_EVENTS_UPSERT_SQL, odd)


def test_failed_batch_replays_exactly_once(spark, feed_dir):
    from gamepulse.operators import uploads as U
    from gamepulse.sources.tables import read_table
    from gamepulse.streaming.common import run_available, stream_table

    odd = data_dir("odd")
    write_parts(odd, "match_uploads", feed_dir, range(0, 2), 2, sort_by="uploaded_at")
    base = tempfile.mkdtemp(prefix="run-out-")
    table, quarantine, ckpt = f"{base}/matches", f"{base}/quarantine", f"{base}/checkpoint"
    MS.init_match_table(read_table(spark, odd, "match_events"), table)
    calls = []

    def fail_first(players, batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("simulated executor loss after the merge")  # made up for the test

    writer = MS.upload_stream_writer(spark, stream_table(spark, feed_dir, "match_uploads"), table, quarantine,
                                     fail_first)
    with pytest.raises(Exception):
        run_available(writer, ckpt)
    writer = MS.upload_stream_writer(spark, stream_table(spark, feed_dir, "match_uploads"), table, quarantine,
                                     fail_first)
    run_available(writer, ckpt)
    assert calls[0] == calls[1]  # the failed batch was replayed
    compare(MS.read_match_table(spark, table), IJ.MATCH_EVENTS_UPSERT_SQL, odd)
    rejected = U.quarantined_rows(U.parse_upload_lines(read_table(spark, odd, "match_uploads")))
    got = MS.read_quarantine(spark, quarantine).select("upload_id", "line_no", "line", "reason")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rejected.collect()))


def test_alerts_follow_late_matches(spark, feed_dir):
    odd = data_dir("odd")
    table = pq.read_table(os.path.join(odd, "match_events.parquet"))
    # Newest matches first, so that every later file moves alerts back in time; one file comes twice.
    newest_first = table.take(pc.sort_indices(table, sort_keys=[("match_date", "descending")]))
    size = -(-table.num_rows // 3)
    for run, parts in enumerate([(0,), (1, 0), (2,)]):
        for part in parts:
            pq.write_table(newest_first.slice(part * size, size), os.path.join(feed_dir, f"match_events_{run}_{part}.parquet"))
        found = AS.rolling_rule_alerts(spark, feed_dir, max_files_per_trigger=1)
    compare(found, ROLLING_RULE_ALERTS_SQL, odd)
    compare(AS.rolling_rule_alerts(spark, feed_dir), ROLLING_RULE_ALERTS_SQL, odd)


def test_a_late_match_withdraws_an_alert(spark, feed_dir):
    # Made-up matches: the second file's match comes first in time and spoils the mean accuracy.
    day = dt.date(2025, 1, 5)
    match = lambda i, on, accuracy: (f"m{i}", "p", on, 1, 1, 1, accuracy, Decimal("0.9"), Decimal("50"), 1, 1, Decimal("1"), 60, False)
    for i, row in enumerate([match(1, day, Decimal("0.7")), match(2, day - dt.timedelta(days=1), Decimal("0.1"))]):
        rows = spark.createDataFrame([row], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MATCH_EVENTS.fields))
        pq.write_table(rows.toArrow(), os.path.join(feed_dir, f"match_events_{i}.parquet"))
        assert AS.rolling_rule_alerts(spark, feed_dir).count() == 1 - i
