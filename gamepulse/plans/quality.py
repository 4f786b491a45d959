"""Data-quality and profiling jobs over the six feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import profiling as P
from gamepulse.operators import quality as Q
from gamepulse.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from gamepulse.sources.tables import read_table

ALL_TABLES = ["users", "sessions", "shop_items", "economy_events", "match_events", "match_uploads"]


def key_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or null primary keys of users, sessions, shop_items and economy_events."""
    out = None
    for table, key in PRIMARY_KEYS.items():
        part = Q.key_violations(read_table(spark, root, table), key, table)
        out = part if out is None else out.unionByName(part)
    return out


KEY_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL" for t, k in PRIMARY_KEYS.items())


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """References to users, sessions or shop items that do not exist."""
    out = None
    for child, col, parent, pcol in FOREIGN_KEYS:
        part = Q.orphan_rows(read_table(spark, root, child), col, read_table(spark, root, parent), pcol, child)
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_value, count(*) AS n "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {col}" for c, col, p, pc in FOREIGN_KEYS)


def match_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Match rows breaking the not-null rule or documented ranges, per column and rule."""
    return Q.match_contract_violations(read_table(spark, root, "match_events"))


def _range_cond(c, lo, hi):
    parts = []
    if lo is not None:
        parts.append(f"{c} < {lo}")
    if hi is not None:
        parts.append(f"{c} > {hi}")
    return " OR ".join(parts)


MATCH_CONTRACT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{f.name}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {f.name} IS NULL) AS n "
     f"FROM match_events" for f in SCHEMAS["match_events"].fields]
    + [f"SELECT '{c}', 'range', count(*) FILTER (WHERE {_range_cond(c, lo, hi)}) FROM match_events"
       for c, lo, hi in Q.MATCH_RANGES])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape and column types of every input table."""
    return P.table_profile({t: read_table(spark, root, t) for t in ALL_TABLES})


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts and shares of every column that has nulls."""
    return P.null_profile({t: read_table(spark, root, t) for t in ALL_TABLES})


def _null_pct_sql(c, t):
    n = f"count(*) FILTER (WHERE {c} IS NULL)"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS null_count, "
            f"CAST((2 * {n} * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM {t} "
            f"HAVING {n} > 0")


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_pct_sql(f.name, t) for t in ALL_TABLES for f in SCHEMAS[t].fields)


def attribute_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each user country, platform, channel and economy event type."""
    users = P.value_counts(read_table(spark, root, "users"), ["country", "platform", "acquisition_channel"])
    events = P.value_counts(read_table(spark, root, "economy_events"), ["event_type"])
    return users.unionByName(events)


ATTRIBUTE_VALUE_COUNTS_SQL = """
WITH long AS (
  SELECT 'country' AS column_name, country AS value FROM users
  UNION ALL SELECT 'platform', platform FROM users
  UNION ALL SELECT 'acquisition_channel', acquisition_channel FROM users
  UNION ALL SELECT 'event_type', event_type FROM economy_events),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM c
"""


TABLE_PROFILE_SQL = f"""
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
              ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ({", ".join(f"'{t}'" for t in ALL_TABLES)})),
n AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in ALL_TABLES)})
SELECT c.table_name, c.column_name, c.ordinal, c.data_type, n.n_rows,
       CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS n_columns
FROM cols c JOIN n USING (table_name)
"""
