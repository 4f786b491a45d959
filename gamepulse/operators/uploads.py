"""Uploaded match CSV lines: parse, validate, quarantine, and merge into the match table.

Parsing is all JVM-side string functions (split, trim, regex tests, ``try_cast``)
over the line column, so it is a narrow, codegen'd map with no shuffle. Merging
is one aggregation keyed on ``match_id`` that keeps, per match, the row with the
highest priority (uploads beat the stored table; later uploads beat earlier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.features import unique_matches
from gamepulse.sources.schemas import MATCH_COLUMNS, MATCH_EVENTS

INT_COLS = ["kills", "deaths", "assists", "shots_fired", "damage_dealt", "play_duration_seconds"]
DEC_COLS = {"accuracy": (6, 4), "headshot_rate": (6, 4), "avg_reaction_time_ms": (7, 1),
            "movement_speed_avg": (6, 2)}
#: Field spellings uploaders use for a missing value.
MISSING_TOKENS = ["", "n/a", "nan", "-", "null"]

_INT_RE = r"^[+-]?[0-9]+\z"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """Split data lines (line 1 of each upload is the header) into checked, typed fields.

    Returns upload_id, line_no, line, uploaded_at, the 14 typed match columns and
    ``reason``: null for an accepted line, else why it was rejected.
    """
    data = uploads.where(F.col("line_no") != 1)
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.transform(F.split(body, ",", -1), lambda x: F.trim(x))
    d = data.select("upload_id", "line_no", "line", "uploaded_at", parts.alias("_f"))
    idx = {c: i for i, c in enumerate(MATCH_COLUMNS)}

    typed = [F.when(F.length(_field(0)) > 0, _field(0)).alias("match_id"),
             F.when(F.length(_field(1)) > 0, _field(1)).alias("player_id"),
             F.when(_field(2).rlike(_DATE_RE), F.try_to_date(_field(2), "yyyy-MM-dd"))
             .alias("match_date")]
    for c in INT_COLS:
        typed.append(F.when(_field(idx[c]).rlike(_INT_RE), _field(idx[c]).try_cast("int")).alias(c))
    for c, (p, s) in DEC_COLS.items():
        raw = _field(idx[c])
        exact = raw.try_cast("decimal(38,18)")
        fitted = raw.try_cast(f"decimal({p},{s})")
        typed.append(F.when(raw.rlike(_DEC_RE) & (exact == fitted.cast("decimal(38,18)")), fitted).alias(c))
    flag = F.lower(_field(idx["is_cheater"]))
    typed.append(F.when(flag == "true", True).when(flag == "false", False).alias("is_cheater"))
    parsed = d.select("upload_id", "line_no", "line", "uploaded_at", "_f", *typed)

    missing = F.exists("_f", lambda x: F.lower(x).isin(*MISSING_TOKENS))
    reason = (F.when(F.size("_f") != 14, F.lit("field_count"))
              .when(missing, F.lit("missing_value"))
              .when(F.col("match_id").isNull() | F.col("player_id").isNull(), F.lit("missing_id"))
              .when(F.col("match_date").isNull(), F.lit("bad_date"))
              .when(F.greatest(*[F.col(c).isNull() for c in INT_COLS]), F.lit("bad_integer"))
              .when(F.greatest(*[F.col(c).isNull() for c in DEC_COLS]), F.lit("bad_decimal"))
              .when(F.col("is_cheater").isNull(), F.lit("bad_boolean")))
    return parsed.withColumn("reason", reason).drop("_f")


def accepted_rows(parsed: DataFrame, with_upload_time: bool = False) -> DataFrame:
    """Accepted lines as typed match rows keyed by (upload_id, line_no)."""
    extra = ["uploaded_at"] if with_upload_time else []
    return parsed.where(F.col("reason").isNull()).select(
        "upload_id", "line_no", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MATCH_EVENTS.fields],
        *extra)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")


def upload_line_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("upload_id").agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                                           F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def upsert_matches(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per match_id: the newest accepted upload row if any, else the stored row.

    ``accepted`` comes from :func:`accepted_rows` with ``with_upload_time=True``.
    An upload always beats the stored row, so the priority pick (latest
    uploaded_at, then upload_id, then line_no) runs over upload rows only; stored
    matches without an upload pass through an anti join on match_id. Merging the
    same uploads again yields the same table.
    """
    cols = MATCH_COLUMNS
    others = [c for c in cols if c != "match_id"]
    prio = F.struct(F.col("uploaded_at"), F.col("upload_id"), F.col("line_no"))
    winners = (accepted.groupBy("match_id").agg(F.max_by(F.struct(*others), prio).alias("_row"))
               .select("match_id", *[F.col(f"_row.{c}").alias(c) for c in others]))
    stored = unique_matches(base).select(*cols)
    untouched = stored.join(winners.select("match_id"), "match_id", "left_anti")
    return untouched.unionByName(winners)
