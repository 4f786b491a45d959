"""Declared schemas of the economy and match-telemetry feeds."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("install_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_start_ts", T.TimestampNTZType()),
    T.StructField("session_end_ts", T.TimestampNTZType()),
    T.StructField("session_number", T.IntegerType()),
])

SHOP_ITEMS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("soft_cost", T.IntegerType()),
    T.StructField("hard_cost", T.IntegerType()),
    T.StructField("is_iap", T.BooleanType()),
])

ECONOMY_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("soft_delta", T.IntegerType()),
    T.StructField("hard_delta", T.IntegerType()),
    T.StructField("revenue_usd", T.DecimalType(18, 2)),
    T.StructField("txn_id", T.StringType()),
])

MATCH_EVENTS = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("kills", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("accuracy", T.DecimalType(6, 4)),
    T.StructField("headshot_rate", T.DecimalType(6, 4)),
    T.StructField("avg_reaction_time_ms", T.DecimalType(7, 1)),
    T.StructField("shots_fired", T.IntegerType()),
    T.StructField("damage_dealt", T.IntegerType()),
    T.StructField("movement_speed_avg", T.DecimalType(6, 2)),
    T.StructField("play_duration_seconds", T.IntegerType()),
    T.StructField("is_cheater", T.BooleanType()),
])

MATCH_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

#: Declared schema of every input table, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "sessions": SESSIONS,
    "shop_items": SHOP_ITEMS,
    "economy_events": ECONOMY_EVENTS,
    "match_events": MATCH_EVENTS,
    "match_uploads": MATCH_UPLOADS,
}

#: Primary key of each economy table.
PRIMARY_KEYS: dict[str, str] = {
    "users": "user_id",
    "sessions": "session_id",
    "shop_items": "item_id",
    "economy_events": "event_id",
}

#: Foreign keys of the economy feeds: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("sessions", "user_id", "users", "user_id"),
    ("economy_events", "user_id", "users", "user_id"),
    ("economy_events", "session_id", "sessions", "session_id"),
    ("economy_events", "item_id", "shop_items", "item_id"),
]

MATCH_COLUMNS: list[str] = [f.name for f in MATCH_EVENTS.fields]


#: Engineered per-player features as stored and exported.
ENGINEERED_FEATURES = T.StructType(
    [T.StructField("player_id", T.StringType()), T.StructField("matches_played", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in [
        "avg_kills", "avg_deaths", "kd_ratio", "avg_accuracy", "stddev_accuracy", "avg_headshot_rate",
        "avg_reaction_time_ms", "stddev_reaction_time_ms", "avg_damage_dealt"]]
    + [T.StructField("cheater_flag", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in [
        "accuracy_z_score", "headshot_z_score", "reaction_z_score", "suspicion_score"]]
    + [T.StructField("consistency_flag", T.IntegerType())])
