"""Engagement and economy KPIs: DAU, revenue, ARPU/ARPPU, retention, funnel.

Every function takes DataFrames shaped like the declared feeds and returns a lazy
DataFrame; nothing here triggers a job. Shuffles are keyed by the grouping key
(date or user); filters and projections sit directly on the scans so Parquet
pushdown and pruning apply. Distinct counts are computed per group with Spark's
partial/final distinct aggregation, so a hot user collapses map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.histogram import equal_width_histogram
from gamepulse.functions.quantiles import exact_quantiles, approx_quantiles
from gamepulse.functions.rounding import round_ratio_half_even
from gamepulse.session import materialize

IAP = "iap_purchase"
SPEND = "spend_soft"
EARN = "earn_soft"
MONEY = "decimal(28,2)"


def _zero_money():
    return F.lit(0).cast(MONEY)


def unique_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` carrying ``cols``.

    Re-sent rows of a key are exact copies, so a hash ``distinct`` over the key
    and the needed columns equals keeping one copy per key; unlike keeping the
    first row per key it needs no aggregation buffers (no sort-based fallback
    for string columns) and still collapses copies map-side.
    """
    return df.select(key, *[c for c in cols if c != key]).distinct()


def purchases(events: DataFrame, cols: list[str]) -> DataFrame:
    """In-app purchases (event type exactly ``iap_purchase``), one row per event_id."""
    return unique_rows(events.where(F.col("event_type") == IAP), "event_id", cols)


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct users per session start date; a session crossing midnight counts once."""
    return (sessions.where(F.col("session_start_ts").isNotNull())
            .groupBy(F.to_date("session_start_ts").alias("activity_date"))
            .agg(F.countDistinct("user_id").alias("dau")))


def approx_daily_active_users(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """DAU from HyperLogLog sketches (exact for small days, ~0.8% error for large ones).

    The sketches are mergeable, so per-partition or per-hour sketches of a huge feed
    can be unioned instead of re-reading raw sessions.
    """
    return (sessions.where(F.col("session_start_ts").isNotNull())
            .groupBy(F.to_date("session_start_ts").alias("activity_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long")
                 .alias("dau_estimate")))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue and distinct payers per purchase date; days without purchases are absent."""
    p = purchases(events.where(F.col("event_ts").isNotNull()), ["user_id", "event_ts", "revenue_usd"])
    return (p.groupBy(F.to_date("event_ts").alias("revenue_date"))
            .agg(F.coalesce(F.sum("revenue_usd"), _zero_money()).cast(MONEY).alias("total_revenue"),
                 F.countDistinct("user_id").alias("payers")))


def daily_arpu_arppu(dau: DataFrame, revenue: DataFrame) -> DataFrame:
    """DAU left-joined to daily revenue; ARPU and ARPPU are 0 on a zero divisor.

    Revenue on a date without any session start drops out here (the KPI is
    driven by active days); both inputs hold one row per date, so the join is
    between two small per-day tables.
    """
    r = revenue.select(F.col("revenue_date").alias("activity_date"), "total_revenue", "payers")
    j = dau.join(r, "activity_date", "left")
    rev = F.coalesce(F.col("total_revenue"), _zero_money()).cast(MONEY)
    payers = F.coalesce(F.col("payers"), F.lit(0)).cast("long")
    j = j.select("activity_date", F.col("dau").cast("long").alias("dau"),
                 rev.alias("total_revenue"), payers.alias("payers"))
    revd = F.col("total_revenue").cast("double")
    return j.select(
        "activity_date", "dau", "total_revenue", "payers",
        F.when(F.col("dau") == 0, 0.0).otherwise(revd / F.col("dau")).alias("arpu"),
        F.when(F.col("payers") == 0, 0.0).otherwise(revd / F.col("payers")).alias("arppu"))


def daily_kpis(arpu: DataFrame, null_arppu: bool = False) -> DataFrame:
    """Add ``payer_conversion = payers / dau`` (0 on a zero DAU).

    ``null_arppu`` blanks ARPPU on days without payers, as the reporting export wants.
    """
    conv = F.when(F.col("dau") == 0, 0.0).otherwise(F.col("payers") / F.col("dau"))
    arppu = F.col("arppu")
    if null_arppu:
        arppu = F.when(F.col("payers") == 0, F.lit(None).cast("double")).otherwise(arppu)
    return arpu.select("activity_date", "dau", "total_revenue", "payers", "arpu",
                       arppu.alias("arppu"), conv.alias("payer_conversion"))


def rolling_dau(dau: DataFrame, n: int = 7) -> DataFrame:
    """Mean of this and the previous ``n - 1`` DAU rows (rows, not calendar days).

    One row per day, so a single ordered window is small at any data volume.
    """
    w = Window.orderBy("activity_date").rowsBetween(-(n - 1), 0)
    return dau.select(
        "activity_date", "dau",
        F.when(F.count(F.lit(1)).over(w) == n, F.avg("dau").over(w)).alias("dau_rolling_avg"))


def threshold_for_dau(dau: DataFrame) -> DataFrame:
    """Cheat-review and auto-ban probability cut-offs scaled to the day's active users."""
    d = F.col("dau")
    review = F.when(d < 50000, 0.40).when(d <= 500000, 0.30).otherwise(0.20)
    ban = F.when(d > 500000, F.lit(0.90))
    return dau.select("activity_date", "dau", review.alias("review_threshold"),
                      ban.cast("double").alias("auto_ban_threshold"))


def retention_cohorts(users: DataFrame, sessions: DataFrame,
                      days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Install cohorts with users active on exactly install day + N.

    Sessions become distinct user-days first (a shuffle on user and date that
    collapses heavy players map-side), then meet the users on ``user_id``. Users
    never active stay in ``installs``; young cohorts show 0.
    """
    cohort_users = users.where(F.col("install_date").isNotNull()).select("user_id", "install_date")
    user_days = (sessions.where(F.col("user_id").isNotNull() & F.col("session_start_ts").isNotNull())
                 .select("user_id", F.to_date("session_start_ts").alias("d")).distinct())
    diff = F.datediff(F.col("d"), F.col("install_date"))
    hits = (user_days.join(cohort_users, "user_id", "inner")
            .where(diff.isin(*days))
            .groupBy("install_date")
            .agg(*[F.count_if(diff == n).alias(f"d{n}_retained") for n in days]))
    installs = cohort_users.groupBy("install_date").agg(F.count(F.lit(1)).alias("installs"))
    j = installs.join(hits, "install_date", "left")
    cols = [F.col("install_date").alias("cohort_date"), F.col("installs").cast("long").alias("installs")]
    cols += [F.coalesce(F.col(f"d{n}_retained"), F.lit(0)).cast("long").alias(f"d{n}_retained")
             for n in days]
    out = j.select(*cols)
    return out.select("*", *[(F.col(f"d{n}_retained") / F.col("installs")).alias(f"d{n}_retention_rate")
                             for n in days])


def retention_matrix(cohorts: DataFrame, horizon: int = 30) -> DataFrame:
    """Cohorts mature for the horizon (on or before latest cohort minus ``horizon`` days).

    If none qualifies every cohort is kept. One row per cohort, so the cut-off is a
    one-row aggregate joined back.
    """
    packed = cohorts.select(F.struct(F.max("cohort_date").alias("mx"),
                                     F.min("cohort_date").alias("mn")).alias("s")).scalar()
    cutoff = F.date_sub(packed["mx"], horizon)
    earliest = packed["mn"]
    keep = (F.col("cohort_date") <= cutoff) | (earliest > cutoff)
    return cohorts.where(keep).select("cohort_date", F.col("d1_retention_rate").alias("d1"),
                                F.col("d7_retention_rate").alias("d7"),
                                F.col("d30_retention_rate").alias("d30"))


FUNNEL_STEPS = ["Installed", "Any session", "Spent soft currency", "Made IAP"]


def engagement_funnel(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Four independent user counts; steps are neither nested nor time-ordered.

    The two event steps come from one pass over the events: per-user flags
    (a grouped max, so a heavy user collapses map-side) summed afterwards,
    instead of two distinct-count scans.
    """
    installed = users.agg(F.count(F.lit(1)).alias("users"))
    any_session = sessions.agg(F.countDistinct("user_id").alias("users"))
    t = F.col("event_type")
    flags = (events.where(F.col("user_id").isNotNull() & t.isin(SPEND, IAP)).groupBy("user_id")
             .agg(F.max((t == SPEND).cast("int")).alias("_spent"), F.max((t == IAP).cast("int")).alias("_bought")))
    steps = flags.agg(F.coalesce(F.sum("_spent"), F.lit(0)).alias("spent"),
                      F.coalesce(F.sum("_bought"), F.lit(0)).alias("bought"))
    parts = [installed, any_session, steps.select(F.col("spent").alias("users")),
             steps.select(F.col("bought").alias("users"))]
    out = None
    for i, (df, name) in enumerate(zip(parts, FUNNEL_STEPS), start=1):
        step = df.select(F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                         F.col("users").cast("long").alias("users"))
        out = step if out is None else out.unionByName(step)
    return out


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Share of installed users per step and drop-off from the previous step (four rows)."""
    w = Window.orderBy("step_order")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    pct = F.try_divide(F.col("users").cast("double"), first.cast("double"))
    drop = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.try_divide(F.col("users").cast("double"), prev.cast("double")))
    drop = F.when(F.col("step_order") == 1, F.lit(0.0)).otherwise(drop)
    return funnel.select("step_order", "step", "users", pct.alias("pct_of_installed"),
                         drop.alias("drop_off_pct"))


KPI_METRICS = ["avg_dau", "total_revenue", "overall_arpu", "overall_arppu", "payer_conversion",
               "avg_d1_retention", "avg_d7_retention", "avg_d30_retention"]


def kpi_summary(arpu: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Eight headline figures as (metric, value) rows.

    ARPU, ARPPU and conversion are pooled over user-days and payer-days; the
    retention means are unweighted over all cohorts.
    """
    a = arpu.agg(F.avg("dau").alias("avg_dau"),
                 F.sum("total_revenue").alias("_rev"),
                 F.sum("dau").alias("_dau"), F.sum("payers").alias("_pay"))
    a = a.select("avg_dau", F.col("_rev").cast("double").alias("total_revenue"),
                 F.try_divide(F.col("_rev").cast("double"), F.col("_dau").cast("double")).alias("overall_arpu"),
                 F.try_divide(F.col("_rev").cast("double"), F.col("_pay").cast("double")).alias("overall_arppu"),
                 F.try_divide(F.col("_pay").cast("double"), F.col("_dau").cast("double")).alias("payer_conversion"))
    c = cohorts.agg(F.avg("d1_retention_rate").alias("avg_d1_retention"),
                    F.avg("d7_retention_rate").alias("avg_d7_retention"),
                    F.avg("d30_retention_rate").alias("avg_d30_retention"))
    rets = ["avg_d1_retention", "avg_d7_retention", "avg_d30_retention"]
    packed = c.select(F.struct(*rets).alias("s")).scalar()
    wide = a.select("*", *[packed[m].alias(m) for m in rets])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in KPI_METRICS])).alias("_m")).select("_m.metric", "_m.value")


# --- engagement breakdowns -------------------------------------------------------------

def daily_installs(users: DataFrame) -> DataFrame:
    return (users.where(F.col("install_date").isNotNull()).groupBy("install_date")
            .agg(F.count(F.lit(1)).alias("installs")))


def session_durations(sessions: DataFrame) -> DataFrame:
    """One row per session_id with fractional minutes and the start date."""
    s = unique_rows(sessions, "session_id", ["user_id", "session_start_ts", "session_end_ts"])
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start_ts"), F.col("session_end_ts"))
    return s.select("session_id", "user_id", "session_start_ts", "session_end_ts",
                    (micros.cast("double") / F.lit(60000000.0)).alias("duration_min"),
                    F.to_date("session_start_ts").alias("session_date"))


def avg_session_duration(durations: DataFrame) -> DataFrame:
    return durations.agg(F.avg("duration_min").alias("avg_duration_min"),
                         F.count("duration_min").alias("sessions_counted"))


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.countDistinct("session_id").alias("sessions")))


def daily_sessions(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.col("session_start_ts").isNotNull())
            .groupBy(F.to_date("session_start_ts").alias("session_date"))
            .agg(F.countDistinct("session_id").alias("session_count")))


def item_type_mix(events: DataFrame, items: DataFrame) -> DataFrame:
    """Events carrying a known item, by item type, with their percentage share.

    Events are counted per item first, so the join sees one row per item.
    """
    ev = unique_rows(events.where(F.col("item_id").isNotNull()), "event_id", ["item_id"])
    per_item = ev.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    cat = items.where(F.col("item_type").isNotNull()).select("item_id", "item_type")
    typed = per_item.join(cat, "item_id", "inner")
    by_type = typed.groupBy("item_type").agg(F.sum("_n").cast("long").alias("n"))
    w = Window.partitionBy(F.lit(1))
    return by_type.select("item_type", "n",
                          (F.lit(100.0) * F.col("n") / F.sum("n").over(w)).alias("pct"))


def iap_revenue_values(events: DataFrame) -> DataFrame:
    """Positive purchase amounts, one per event_id."""
    return purchases(events.where(F.col("revenue_usd") > 0), ["revenue_usd"]).select("revenue_usd")


def iap_revenue_summary(events: DataFrame, reuse_values: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max of positive purchase amounts.

    Mean and quartiles are computed exactly in decimal and rounded halves-to-even to
    2 decimals; the deviation is a double rounded the same way. ``reuse_values``
    checkpoints the (small) purchase amounts once, since the exact quartiles take
    several passes over them.
    """
    vals = iap_revenue_values(events)
    if reuse_values:
        vals = materialize(vals)
    # A global aggregate always yields exactly one row (count 0 on empty input).
    basic = vals.agg(
        F.count("revenue_usd").alias("count"),
        F.sum("revenue_usd").alias("_sum"),
        F.stddev_samp(F.col("revenue_usd").cast("double")).alias("_std"),
        F.min("revenue_usd").alias("_min"), F.max("revenue_usd").alias("_max")).withColumn("_g", F.lit(0))
    q = exact_quantiles(vals.withColumn("_g", F.lit(0)), ["_g"], "revenue_usd", [0.25, 0.5, 0.75])
    qv = q.select("_g", "q", ((F.col("lower") + (F.col("upper") - F.col("lower")) * F.col("frac"))
                              .cast("decimal(38,12)")).alias("_qv"))
    qw = qv.groupBy("_g").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("_qv")).toDF("_g", "_p25", "_p50", "_p75")
    j = basic.join(qw, "_g", "left")

    def r2(c):
        return round_ratio_half_even(F.col(c) * F.lit(10 ** 12), F.lit(10 ** 12), 2)

    mean = round_ratio_half_even((F.col("_sum") * F.lit(100)).cast("decimal(38,0)"),
                                 F.col("count") * F.lit(100), 2)
    return j.select(F.col("count"), mean.alias("mean"), F.bround("_std", 2).alias("std"),
                    F.col("_min").cast("double").alias("min"), r2("_p25").alias("p25"),
                    r2("_p50").alias("p50"), r2("_p75").alias("p75"),
                    F.col("_max").cast("double").alias("max"))


def lifetime_payer_conversion(users: DataFrame, events: DataFrame) -> DataFrame:
    payers = events.where(F.col("event_type") == IAP).agg(F.countDistinct("user_id").alias("payers"))
    total = users.agg(F.count(F.lit(1)).alias("total_users"))
    return payers.select("payers", total.scalar().alias("total_users")).select(
        "payers", "total_users",
        F.try_divide(F.col("payers").cast("double"), F.col("total_users").cast("double")).alias("rate"))


SEGMENT_DIMENSIONS = ["country", "platform", "acquisition_channel"]


def revenue_by_segment(users: DataFrame, events: DataFrame,
                       dimensions: list[str] | None = None) -> DataFrame:
    """Users, payers, revenue and ARPU per value of each user attribute (null a value too).

    Purchases are summed per user first, so the join with users is one row per
    paying user; the per-dimension rollup is then a single grouped pass over
    users with the dimension unpivoted.
    """
    dims = dimensions or SEGMENT_DIMENSIONS
    spend = (purchases(events.where(F.col("user_id").isNotNull()), ["user_id", "revenue_usd"])
             .groupBy("user_id")
             .agg(F.coalesce(F.sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("_rev")))
    u = users.select("user_id", *dims).join(spend, "user_id", "left")
    long = u.select(
        "_rev",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                            for d in dims])).alias("_d")).select("_d.dimension", "_d.value", "_rev")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_rev").alias("payers"),
        F.coalesce(F.sum("_rev"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"))
    return agg.select("dimension", "value", "users", "payers", "revenue",
                      (F.col("revenue").cast("double") / F.col("users")).alias("arpu"))


def cohort_spend_curve(users: DataFrame, events: DataFrame) -> DataFrame:
    """Cumulative payers and revenue of each install cohort, for every day up to the last event.

    Purchases are summed per user and day before they meet the users. Those dated before
    the install count from day 0. Cohorts after the last event have no rows.
    """
    cohorts = users.where(F.col("install_date").isNotNull()).select("user_id", F.col("install_date").alias("cohort_date"))
    last_day = events.select(F.to_date(F.max("event_ts"))).scalar()
    spend = (purchases(events.where(F.col("event_ts").isNotNull()), ["user_id", "event_ts", "revenue_usd"])
             .groupBy("user_id", F.to_date("event_ts").alias("_date")).agg(F.sum("revenue_usd").alias("_spent"))
             .join(cohorts, "user_id")
             .withColumn("day", F.greatest(F.datediff("_date", "cohort_date"), F.lit(0))))
    revenue = spend.groupBy("cohort_date", "day").agg(F.sum("_spent").alias("_spent"))
    first = (spend.groupBy("cohort_date", "user_id").agg(F.min("day").alias("day"))
             .groupBy("cohort_date", "day").agg(F.count(F.lit(1)).alias("_new")))
    days = (cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("installs"))
            .withColumn("_last", F.datediff(last_day, "cohort_date")).where("_last >= 0")
            .select("cohort_date", "installs", F.explode(F.sequence(F.lit(0), "_last")).alias("day")))
    so_far = Window.partitionBy("cohort_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(first, ["cohort_date", "day"], "left").join(revenue, ["cohort_date", "day"], "left")
            .select("cohort_date", "day", "installs",
                    F.coalesce(F.sum("_new").over(so_far), F.lit(0)).cast("long").alias("payers"),
                    F.coalesce(F.sum("_spent").over(so_far), _zero_money()).cast(MONEY).alias("revenue"))
            .withColumn("revenue_per_install", F.col("revenue").cast("double") / F.col("installs")))


def item_performance(items: DataFrame, events: DataFrame) -> DataFrame:
    """Uses, users, soft currency spent and revenue per catalogue item (zeros when unused)."""
    ev = unique_rows(events.where(F.col("event_type").isin(SPEND, IAP) & F.col("item_id").isNotNull()),
                     "event_id", ["event_type", "item_id", "user_id", "soft_delta", "revenue_usd"])
    per = ev.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.countDistinct("user_id").alias("users"),
        (-F.coalesce(F.sum(F.when(F.col("event_type") == SPEND, F.col("soft_delta"))), F.lit(0)))
        .cast("long").alias("soft_spent"),
        F.coalesce(F.sum(F.when(F.col("event_type") == IAP, F.col("revenue_usd"))),
                   F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"))
    j = items.select("item_id", "item_type").join(per, "item_id", "left")
    return j.select("item_id", "item_type",
                    F.coalesce("uses", F.lit(0)).cast("long").alias("uses"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    F.coalesce("soft_spent", F.lit(0)).cast("long").alias("soft_spent"),
                    F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"))


def offer_targets(events: DataFrame) -> DataFrame:
    """Users who spend soft currency and never purchased, with their soft-currency activity.

    One grouped pass per user: the never-purchased test is a per-user flag in the
    same aggregation instead of a second scan and anti join.
    """
    ev = unique_rows(events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(SPEND, EARN, IAP)),
                     "event_id", ["user_id", "event_type", "soft_delta", "event_ts"])
    t = F.col("event_type")
    per = ev.groupBy("user_id").agg(
        F.count_if(t == SPEND).alias("spend_events"),
        (-F.coalesce(F.sum(F.when(t == SPEND, F.col("soft_delta"))), F.lit(0))).cast("long").alias("soft_spent"),
        F.count_if(t == EARN).alias("earn_events"),
        F.coalesce(F.sum(F.when(t == EARN, F.col("soft_delta"))), F.lit(0)).cast("long").alias("soft_earned"),
        F.max(F.when(t == SPEND, F.col("event_ts"))).alias("last_spend_ts"),
        F.count_if(t == IAP).alias("_iap"))
    return (per.where((F.col("spend_events") > 0) & (F.col("_iap") == 0))
            .select("user_id", "spend_events", "soft_spent", "earn_events", "soft_earned",
                    "last_spend_ts"))


def positive_durations(durations: DataFrame) -> DataFrame:
    return durations.where(F.col("duration_min") > 0).select("duration_min")


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    h = equal_width_histogram(values, [], column, bins)
    return h.select("bin", "lo", "hi", "n")


def approx_duration_quantiles(durations: DataFrame,
                              qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    q = approx_quantiles(positive_durations(durations), [], "duration_min", qs)
    return q.select("q", F.col("value").alias("duration_min"))


def kde(values: DataFrame, column: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` evenly spaced points, bandwidth ``sd * n^(-1/5)``.

    Values collapse to distinct values with counts first; each distinct value
    then emits its kernel term for every grid point (a fixed fan-out of ``grid``)
    and a partial aggregation per grid point sums them map-side. The four global
    statistics enter as scalar subqueries, so no join is needed.
    """
    v = values.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = v.agg(F.count("_v").alias("n"), F.stddev_samp("_v").alias("sd"),
                  F.min("_v").alias("mn"), F.max("_v").alias("mx"))
    packed = stats.select(F.struct(
        F.col("n").cast("double").alias("n"),
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        "mn", "mx").alias("s")).scalar()
    n, h, mn, mx = packed["n"], packed["h"], packed["mn"], packed["mx"]
    distinct = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    k = F.col("k")
    x = mn + (mx - mn) * (k - 1).cast("double") / F.lit(float(grid - 1))
    fan = distinct.select("_v", "_c", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("k"))
    term = F.col("_c") * F.exp(-F.pow(x - F.col("_v"), 2) / (F.lit(2.0) * h * h))
    dens = fan.groupBy("k").agg(F.sum(term).alias("_s"))
    out = dens.select(k.cast("int").alias("k"), x.alias("x"),
                      (F.col("_s") / (n * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    return out.where((n >= 2) & (h > 0))
