"""Data-quality reports standing in for database constraints Spark does not enforce.

Primary keys become reports of repeated or null keys, foreign keys become
orphan reports (a null reference is valid), and the declared column contract
becomes per-rule violation counts. Each report is one or two grouped passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.sources.schemas import MATCH_COLUMNS


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, plus a row for null keys (key_value null).

    One aggregation keyed on the key; repeated copies collapse map-side.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col("key_value").isNull()).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("string").alias("key_value"),
        F.col("n").cast("long").alias("n"))


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                child_table: str) -> DataFrame:
    """Non-null references missing from the parent, with the number of child rows carrying each.

    Child references are counted per value before the anti join, so the join
    sees one row per distinct reference.
    """
    refs = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_col).alias("missing_value")).where(F.col("missing_value").isNotNull())
    missing = refs.join(keys, "missing_value", "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                          F.col("missing_value").cast("string").alias("missing_value"),
                          F.col("n").cast("long").alias("n"))


#: Documented value ranges of match telemetry (inclusive bounds; None = open).
MATCH_RANGES: list[tuple[str, float | None, float | None]] = [
    ("kills", 0, None), ("deaths", 0, None), ("assists", 0, None), ("accuracy", 0.01, 1),
    ("headshot_rate", 0, 1), ("avg_reaction_time_ms", 10, 800), ("shots_fired", 1, None),
    ("damage_dealt", 0, None), ("movement_speed_avg", 0.5, 15), ("play_duration_seconds", 60, None),
]


def match_contract_violations(matches: DataFrame) -> DataFrame:
    """Rows breaking not-null (all 14 columns) or the documented ranges, per column and rule.

    One aggregation pass of conditional counts; a null never breaks a range rule.
    """
    cells = [(c, "not_null", F.col(c).isNull()) for c in MATCH_COLUMNS]
    for c, lo, hi in MATCH_RANGES:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        cells.append((c, "range", F.coalesce(bad, F.lit(False))))
    agg = matches.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(cells)])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                             F.col(f"_v{i}").cast("long").alias("n"))
                    for i, (c, rule, _) in enumerate(cells)])
    return agg.select(F.explode(arr).alias("_r")).select("_r.*")
