"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which breaks when one group holds a large share of a big table. The exact
form here never does: it counts each distinct value once, adds the counts up in
value order over many tasks, and picks the values at the wanted positions. Linear
interpolation between them then follows the usual ``q * (n - 1)`` position rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.curves import running_totals, running_totals_desc, with_group_row

_ACCURACY = 10000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    qs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys`` group.

    Returns ``keys..., q, n, lower, upper, frac`` where ``lower`` and ``upper``
    are the sorted values at positions ``floor(q*(n-1))`` and the next one (the
    same at the end), in the value's own type, and ``frac`` is the exact decimal
    weight of ``upper``. The quantile is ``lower + (upper - lower) * frac``; see
    :func:`interpolate`. Groups without non-null values produce no rows.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    last = F.col("n") - 1

    def target(q: float) -> Column:
        place = F.lit(str(q)).cast("decimal(20,10)") * last.cast("decimal(20,0)")
        whole = F.floor(place).cast("long")
        return F.struct(F.lit(q).alias("q"), whole.alias("p0"), F.least(whole + 1, last).alias("p1"),
                        (place - F.floor(place)).cast("decimal(20,10)").alias("frac"))

    start = F.col("n") - F.col("cum__c")
    placed = with_group_row(running_totals_desc(counts, "_v", ["_c"], keys), sizes, keys).select(
        *keys, "_v", "n", start.alias("_start"), (start + F.col("_c")).alias("_end"),
        F.array(*[target(float(q)) for q in qs]).alias("_targets"))
    hits = placed.select(*keys, "_v", "n", "_start", "_end", F.explode(F.filter(
        "_targets", lambda t: (t["p1"] >= F.col("_start")) & (t["p0"] < F.col("_end")))).alias("_t"))

    def at(place: str) -> Column:
        inside = (F.col("_start") <= F.col(place)) & (F.col(place) < F.col("_end"))
        return F.max(F.when(inside, F.col("_v")))

    return (hits.groupBy(*keys, "n", F.col("_t.q").alias("q"), F.col("_t.frac").alias("frac"))
            .agg(at("_t.p0").alias("lower"), at("_t.p1").alias("upper"))
            .select(*keys, "q", "n", "lower", "upper", "frac"))


def interpolate(lower: str = "lower", upper: str = "upper", frac: str = "frac"):
    """``lower + (upper - lower) * frac``: exact for decimal inputs, a double otherwise."""
    lo, hi, fr = F.col(lower), F.col(upper), F.col(frac)
    return lo + (hi - lo) * fr


def quantile_double(lower: str = "lower", upper: str = "upper", frac: str = "frac"):
    """Interpolated quantile as a double (doubles interpolate in double arithmetic)."""
    lo = F.col(lower).cast("double")
    hi = F.col(upper).cast("double")
    return lo + (hi - lo) * F.col(frac).cast("double")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     qs: Sequence[float], accuracy: int = _ACCURACY) -> DataFrame:
    """Sketch quantiles (rank error at most ``n / accuracy``) in one aggregation pass.

    Returns ``keys..., q, value, n``; ``n`` is the exact count of non-null values.
    Groups without values produce no rows.
    """
    keys = list(keys)
    agg = (df.where(F.col(value).isNotNull()).groupBy(*keys)
             .agg(F.count(value).alias("n"),
                  F.percentile_approx(value, list(qs), accuracy).alias("_vals")))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                          F.col("_vals").alias("value"))
    return (agg.select(*keys, "n", F.explode(zipped).alias("_z"))
               .select(*keys, F.col("_z.q").alias("q"),
                       F.col("_z.value").cast("double").alias("value"), "n"))


def smallest_k(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str,
               quotas: DataFrame) -> DataFrame:
    """Mark the ``k`` smallest rows of each group by ``(value, tiebreak)``, exactly.

    ``quotas`` holds ``keys..., k``. Returns ``df`` with a boolean ``selected``. Rows are
    numbered over value ranges, so no group ever has to sit in one task.
    """
    numbered = running_totals(df.select("*", F.struct(value, tiebreak).alias("_at"), F.lit(1).alias("_one")),
                              F.col("_at").asc(), ["_one"], keys)
    return numbered.join(quotas, list(keys)).select(*df.columns, (F.col("cum__one") <= F.col("k")).alias("selected"))
