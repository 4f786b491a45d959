"""Load, refresh and export jobs: raw economy layer, KPI tables, match table upkeep.

These jobs write derived tables through :class:`~gamepulse.sources.warehouse.Warehouse`
(new committed version per run, so reruns replace and readers never see a partial
table) and return what landed, read back from storage.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.operators import uploads as U
from gamepulse.operators.economy import unique_rows
from gamepulse.operators.features import player_features_all, unique_matches
from gamepulse.plans.anticheat_sql import feature_aggs_sql
from gamepulse.session import materialize
from gamepulse.sources.csv_feeds import read_csv_feed
from gamepulse.sources.schemas import FOREIGN_KEYS, MATCH_COLUMNS, PRIMARY_KEYS, SCHEMAS
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse, read_csv, write_csv
from pyspark.sql import types as T

ECONOMY_TABLES = ["users", "sessions", "shop_items", "economy_events"]


def load_economy_raw(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Write the four economy feeds as typed raw tables, one row per non-null key.

    Returns per table: rows read, rows written, repeated rows and orphan references
    among the written rows (each broken reference counts once).
    """
    warehouse.create_layers("raw", "curated")
    for t in ECONOMY_TABLES:
        key = PRIMARY_KEYS[t]
        src = read_table(spark, root, t)
        # Rows repeating a key are exact copies, so a hash distinct keeps one per key.
        warehouse.replace_table(src.where(F.col(key).isNotNull()).distinct(), "raw", t)
    written = {t: warehouse.read_table("raw", t, SCHEMAS[t]) for t in ECONOMY_TABLES}
    orphans: dict[str, DataFrame] = {}
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = written[parent].select(F.col(pcol).alias("_k"))
        refs = written[child].where(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
        miss = refs.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("n"))
        orphans[child] = miss if child not in orphans else orphans[child].union(miss)
    out = None
    for t in ECONOMY_TABLES:
        read_n = read_table(spark, root, t).agg(F.count(F.lit(1))).scalar()
        written_n = written[t].agg(F.count(F.lit(1))).scalar()
        orphan_n = orphans[t].agg(F.sum("n")).scalar() if t in orphans else F.lit(0)
        row = spark.range(1).select(
            F.lit(t).alias("table_name"), read_n.cast("long").alias("rows_read"),
            written_n.cast("long").alias("rows_written"),
            (read_n - written_n).cast("long").alias("repeated_rows"),
            F.coalesce(orphan_n, F.lit(0)).cast("long").alias("orphan_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def economy_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the economy feeds into the raw layer and report what landed."""
    return load_economy_raw(spark, root, Warehouse(spark))


ECONOMY_RAW_LOAD_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM users WHERE user_id IS NOT NULL),
s AS (SELECT DISTINCT ON (session_id) * FROM sessions WHERE session_id IS NOT NULL),
i AS (SELECT DISTINCT ON (item_id) * FROM shop_items WHERE item_id IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) * FROM economy_events WHERE event_id IS NOT NULL)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, (SELECT count(*) FROM u) AS rows_written,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM u) AS repeated_rows, CAST(0 AS BIGINT) AS orphan_rows
UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions), (SELECT count(*) FROM s),
       (SELECT count(*) FROM sessions) - (SELECT count(*) FROM s),
       (SELECT count(*) FROM s WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'shop_items', (SELECT count(*) FROM shop_items), (SELECT count(*) FROM i),
       (SELECT count(*) FROM shop_items) - (SELECT count(*) FROM i), 0
UNION ALL SELECT 'economy_events', (SELECT count(*) FROM economy_events), (SELECT count(*) FROM e),
       (SELECT count(*) FROM economy_events) - (SELECT count(*) FROM e),
       (SELECT count(*) FROM e WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u))
       + (SELECT count(*) FROM e WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM s))
       + (SELECT count(*) FROM e WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM i))
"""


def wide_events(users: DataFrame, sessions: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Each economy event once, with columns of its user, session and item where their ids are known."""
    event = ["event_id", "user_id", "session_id", "event_ts", "event_type", "item_id", "soft_delta", "revenue_usd"]
    return (unique_rows(events, "event_id", event)
            .join(users.select("user_id", "install_date", "country", "platform", "acquisition_channel"), "user_id", "left")
            .join(unique_rows(sessions, "session_id", ["session_start_ts"]), "session_id", "left")
            .join(items.select("item_id", "item_name", "item_type"), "item_id", "left")
            .select(*event, "install_date", "country", "platform", "acquisition_channel", "session_start_ts", "item_name", "item_type"))


class BrokenFeed(ValueError):
    """Raised when a line of a CSV feed breaks the declared types."""


def _loaded_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    try:
        return materialize(read_csv_feed(spark, path, SCHEMAS[table]))
    except (Py4JJavaError, PySparkException) as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        raise BrokenFeed(f"a line of {path} breaks the declared types of {table}") from error


def load_economy_csv(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the four economy feeds from ``<folder>/<table>.csv`` and join them into one wide event table.

    The typed tables replace earlier ones in the ``raw`` layer once all four are read; a line that breaks
    the declared types stops the load before any of them changes.
    """
    staged = {t: _loaded_feed(spark, f"{folder.rstrip('/')}/{t}.csv", t) for t in ECONOMY_TABLES}
    for t, rows in staged.items():
        warehouse.replace_table(rows, "raw", f"{t}_csv")
    loaded = [warehouse.read_table("raw", f"{t}_csv", SCHEMAS[t]) for t in ECONOMY_TABLES]
    warehouse.replace_table(wide_events(*loaded), "curated", "economy_events_wide")
    return warehouse.read_table("curated", "economy_events_wide")


def refresh_economy_kpis(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily KPI table, retention cohorts and the summary; publish curated views.

    The daily table is written once and both the summary and the views read it
    back, so sessions and events are aggregated once per refresh.
    """
    users = read_table(spark, root, "users")
    sessions = read_table(spark, root, "sessions")
    events = read_table(spark, root, "economy_events")
    warehouse.create_layers("curated")
    warehouse.replace_table(E.daily_revenue(events), "curated", "daily_revenue")
    arpu = E.daily_arpu_arppu(E.daily_active_users(sessions), warehouse.read_table("curated", "daily_revenue"))
    warehouse.replace_table(E.daily_kpis(arpu), "curated", "daily_kpis")
    daily = warehouse.read_table("curated", "daily_kpis")
    warehouse.replace_table(E.retention_cohorts(users, sessions), "curated", "retention_cohorts")
    cohorts = warehouse.read_table("curated", "retention_cohorts")
    warehouse.replace_table(E.kpi_summary(daily, cohorts), "curated", "kpi_summary")
    warehouse.replace_table(E.engagement_funnel(users, sessions, events), "curated", "engagement_funnel")
    views = {
        "v_daily_active_users": "SELECT activity_date, dau FROM curated.daily_kpis",
        "v_daily_revenue": "SELECT revenue_date, total_revenue, payers FROM curated.daily_revenue",
        "v_daily_arpu_arppu": "SELECT activity_date, dau, total_revenue, payers, arpu, arppu FROM curated.daily_kpis",
        "v_retention_cohorts": "SELECT * FROM curated.retention_cohorts",
        "v_engagement_funnel": "SELECT * FROM curated.engagement_funnel",
    }
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW curated.{name} AS {body}")
    return daily


def economy_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the daily economy KPI table with cohort and summary outputs."""
    return refresh_economy_kpis(spark, root, Warehouse(spark))




def export_daily_kpis(daily: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write the daily KPI export (one CSV, header, ARPPU blank without payers) and read it back."""
    out = daily.select(F.col("activity_date").alias("date"), "dau", "total_revenue", "payers", "arpu",
                       F.when(F.col("payers") == 0, F.lit(None).cast("double")).otherwise(F.col("arppu"))
                       .alias("arppu"), "payer_conversion")
    written = write_csv(out, path)
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("dau", T.LongType()),
                           T.StructField("total_revenue", T.DecimalType(28, 2)),
                           T.StructField("payers", T.LongType()), T.StructField("arpu", T.DoubleType()),
                           T.StructField("arppu", T.DoubleType()),
                           T.StructField("payer_conversion", T.DoubleType())])
    return read_csv(spark, written, schema)


def daily_kpi_export(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the KPI table and export it as a CSV report."""
    wh = Warehouse(spark)
    daily = refresh_economy_kpis(spark, root, wh)
    return export_daily_kpis(daily, f"{wh.root}/exports/daily_kpis_csv", spark)


def rebuild_match_table(matches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write matches once each, partitioned by match_date and sorted by player within files."""
    warehouse.replace_table(unique_matches(matches).select(*MATCH_COLUMNS), "curated", "match_events",
                            partition_by=["match_date"], sort_within=["player_id"])
    return warehouse.read_table("curated", "match_events").select(*MATCH_COLUMNS)


def match_table_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the de-duplicated match table laid out by date and player."""
    return rebuild_match_table(read_table(spark, root, "match_events"), Warehouse(spark))


MATCH_TABLE_REBUILD_SQL = "SELECT DISTINCT ON (match_id) * FROM match_events"


def ingest_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse upload lines, write the quarantine and per-upload counts, return accepted rows."""
    parsed = U.parse_upload_lines(uploads)
    warehouse.replace_table(parsed, "raw", "match_upload_lines_parsed")
    stored = warehouse.read_table("raw", "match_upload_lines_parsed")
    warehouse.replace_table(U.quarantined_rows(stored), "raw", "match_upload_quarantine")
    warehouse.replace_table(U.upload_line_counts(stored), "raw", "match_upload_counts")
    return U.accepted_rows(stored)


def match_upload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse uploaded match CSV lines into typed rows; quarantine malformed lines."""
    return ingest_uploads(read_table(spark, root, "match_uploads"), Warehouse(spark))


def merge_uploads(base: DataFrame, uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge accepted upload rows into the match table by match_id, newest upload winning.

    The merged table is written as a new committed version (readers switch at
    commit) and the merged upload ids are recorded beside it.
    """
    return merge_accepted(base, stored_uploads(uploads), warehouse)


def stored_uploads(uploads: DataFrame) -> DataFrame:
    """Accepted upload rows, parsed once for all later steps."""
    return materialize(U.accepted_rows(U.parse_upload_lines(uploads), with_upload_time=True))


def merge_accepted(base: DataFrame, accepted: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the match table with ``accepted`` upload rows merged in."""
    merged = U.upsert_matches(base, accepted)
    warehouse.replace_table(merged, "curated", "match_events_merged",
                            partition_by=["match_date"], sort_within=["player_id"])
    warehouse.replace_table(accepted.select("upload_id").distinct(), "curated", "merged_upload_ids")
    return warehouse.read_table("curated", "match_events_merged").select(*MATCH_COLUMNS)


def match_events_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert accepted uploaded match rows into the match table by match_id."""
    return merge_uploads(read_table(spark, root, "match_events"), read_table(spark, root, "match_uploads"),
                         Warehouse(spark))


FEATURE_TABLE = "player_features_all"


def refresh_player_features(base: DataFrame, merged: DataFrame, accepted: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring the stored all-matches player features up to date after ``accepted`` rows were merged.

    Only players of uploaded matches, and those who held these matches before, are computed anew.
    Those left without matches lose their row. The new table replaces the old one at once.
    """
    stored = warehouse.read_table("curated", FEATURE_TABLE)
    former = base.join(accepted.select("match_id").distinct(), "match_id", "left_semi")
    changed = materialize(accepted.select("player_id").union(former.select("player_id")).distinct())
    rebuilt = player_features_all(merged.join(changed, "player_id", "left_semi"))
    warehouse.replace_table(stored.join(changed, "player_id", "left_anti").unionByName(rebuilt), "curated", FEATURE_TABLE)
    return warehouse.read_table("curated", FEATURE_TABLE)


def player_features_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the all-matches player features, merge uploaded matches and update the changed players."""
    warehouse, matches = Warehouse(spark), read_table(spark, root, "match_events")
    warehouse.replace_table(player_features_all(matches), "curated", FEATURE_TABLE)
    accepted = stored_uploads(read_table(spark, root, "match_uploads"))
    return refresh_player_features(matches, merge_accepted(matches, accepted, warehouse), accepted, warehouse)


_PARSE_CTE = r"""
d AS (SELECT upload_id, line_no, line, uploaded_at,
             list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x, ' ')) AS f
      FROM match_uploads WHERE line_no <> 1),
p AS (SELECT upload_id, line_no, line, uploaded_at, f,
  CASE WHEN length(f[1]) > 0 THEN f[1] END AS match_id,
  CASE WHEN length(f[2]) > 0 THEN f[2] END AS player_id,
  CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END
    AS match_date,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS kills,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS deaths,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS assists,
  CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(f[7] AS DECIMAL(38,18)) = TRY_CAST(f[7] AS DECIMAL(6,4)) THEN TRY_CAST(f[7] AS DECIMAL(6,4)) END
    AS accuracy,
  CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(f[8] AS DECIMAL(38,18)) = TRY_CAST(f[8] AS DECIMAL(6,4)) THEN TRY_CAST(f[8] AS DECIMAL(6,4)) END
    AS headshot_rate,
  CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(f[9] AS DECIMAL(38,18)) = TRY_CAST(f[9] AS DECIMAL(7,1)) THEN TRY_CAST(f[9] AS DECIMAL(7,1)) END
    AS avg_reaction_time_ms,
  CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS shots_fired,
  CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS damage_dealt,
  CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(f[12] AS DECIMAL(38,18)) = TRY_CAST(f[12] AS DECIMAL(6,2)) THEN TRY_CAST(f[12] AS DECIMAL(6,2)) END
    AS movement_speed_avg,
  CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS play_duration_seconds,
  CASE lower(f[14]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_cheater
  FROM d),
ok AS (SELECT * FROM p WHERE len(f) = 14
  AND NOT list_bool_or(list_transform(f, lambda x: lower(x) IN ('', 'n/a', 'nan', '-', 'null')))
  AND match_id IS NOT NULL AND player_id IS NOT NULL AND match_date IS NOT NULL
  AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL AND shots_fired IS NOT NULL
  AND damage_dealt IS NOT NULL AND play_duration_seconds IS NOT NULL AND accuracy IS NOT NULL
  AND headshot_rate IS NOT NULL AND avg_reaction_time_ms IS NOT NULL AND movement_speed_avg IS NOT NULL
  AND is_cheater IS NOT NULL)"""

MATCH_UPLOAD_INGEST_SQL = f"""
WITH {_PARSE_CTE}
SELECT upload_id, line_no, match_id, player_id, match_date, kills, deaths, assists, accuracy, headshot_rate,
       avg_reaction_time_ms, shots_fired, damage_dealt, movement_speed_avg, play_duration_seconds, is_cheater
FROM ok
"""

MATCH_EVENTS_UPSERT_SQL = f"""
WITH {_PARSE_CTE},
cand AS (
  SELECT {', '.join(MATCH_COLUMNS)}, 1 AS src, uploaded_at AS up_at, upload_id AS up_id, line_no AS up_ln FROM ok
  UNION ALL
  SELECT {', '.join(MATCH_COLUMNS)}, 0, NULL, NULL, NULL FROM match_events),
ranked AS (SELECT *, row_number() OVER (PARTITION BY match_id
             ORDER BY src DESC, up_at DESC NULLS LAST, up_id DESC NULLS LAST, up_ln DESC NULLS LAST) AS rn FROM cand)
SELECT {', '.join(MATCH_COLUMNS)} FROM ranked WHERE rn = 1
"""

PLAYER_FEATURES_REFRESH_SQL = f"""
WITH merged AS ({MATCH_EVENTS_UPSERT_SQL})
SELECT player_id, {feature_aggs_sql(False)}
FROM merged GROUP BY player_id
"""


def _kpi_sql(null_arppu: bool) -> str:
    from gamepulse.plans import economy as J
    arppu = "CASE WHEN payers = 0 THEN NULL ELSE arppu END" if null_arppu else "arppu"
    date = "activity_date AS date" if null_arppu else "activity_date"
    return (f"WITH {J._ARPU_CTE} SELECT {date}, dau, total_revenue, payers, arpu, {arppu} AS arppu, "
            f"CASE WHEN dau = 0 THEN 0.0 ELSE payers / dau END AS payer_conversion FROM arpu")


ECONOMY_KPI_REFRESH_SQL = _kpi_sql(False)
DAILY_KPI_EXPORT_SQL = _kpi_sql(True)

ECONOMY_EVENTS_DEDUP_SQL = "SELECT DISTINCT ON (event_id) * FROM economy_events"
