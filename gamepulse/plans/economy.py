"""Economy jobs: engagement, revenue, retention and funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import economy as E
from gamepulse.operators import monetisation
from gamepulse.operators.balances import depletions, running_balances
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users starting a session on each calendar date."""
    return E.daily_active_users(_t(spark, root, "sessions"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(session_start_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS dau
FROM sessions WHERE session_start_ts IS NOT NULL GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users estimated from mergeable distinct-count sketches."""
    return E.approx_daily_active_users(_t(spark, root, "sessions"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue and distinct payers per date with purchases."""
    return E.daily_revenue(_t(spark, root, "economy_events"))


_PURCHASES_SQL = """
purchases AS (
  SELECT DISTINCT ON (event_id) * FROM economy_events WHERE event_type = 'iap_purchase'
)"""

DAILY_REVENUE_SQL = f"""
WITH {_PURCHASES_SQL}
SELECT CAST(event_ts AS DATE) AS revenue_date,
       CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT user_id) AS payers
FROM purchases WHERE event_ts IS NOT NULL GROUP BY 1
"""


def _arpu(spark: SparkSession, root: str) -> DataFrame:
    dau = E.daily_active_users(_t(spark, root, "sessions"))
    rev = E.daily_revenue(_t(spark, root, "economy_events"))
    return E.daily_arpu_arppu(dau, rev)


def daily_arpu_arppu(spark: SparkSession, root: str) -> DataFrame:
    """DAU joined with revenue: revenue per active and per paying user each day."""
    return _arpu(spark, root)


_ARPU_CTE = f"""
dau AS ({DAILY_ACTIVE_USERS_SQL}),
rev AS ({DAILY_REVENUE_SQL}),
arpu AS (
  SELECT d.activity_date, d.dau,
         CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
         coalesce(r.payers, 0) AS payers,
         CASE WHEN d.dau = 0 THEN 0.0 ELSE CAST(coalesce(r.total_revenue, 0) AS DOUBLE) / d.dau END AS arpu,
         CASE WHEN coalesce(r.payers, 0) = 0 THEN 0.0
              ELSE CAST(r.total_revenue AS DOUBLE) / r.payers END AS arppu
  FROM dau d LEFT JOIN rev r ON r.revenue_date = d.activity_date
)"""

DAILY_ARPU_ARPPU_SQL = f"WITH {_ARPU_CTE} SELECT * FROM arpu"


def rolling_dau(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row trailing mean of daily active users."""
    return E.rolling_dau(E.daily_active_users(_t(spark, root, "sessions")))


ROLLING_DAU_SQL = f"""
WITH dau AS ({DAILY_ACTIVE_USERS_SQL})
SELECT activity_date, dau,
       CASE WHEN count(*) OVER w = 7 THEN avg(dau) OVER w END AS dau_rolling_avg
FROM dau WINDOW w AS (ORDER BY activity_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def threshold_for_dau(spark: SparkSession, root: str) -> DataFrame:
    """Daily cheat-review and auto-ban probability cut-offs from the day's DAU."""
    return E.threshold_for_dau(E.daily_active_users(_t(spark, root, "sessions")))


THRESHOLD_FOR_DAU_SQL = f"""
WITH dau AS ({DAILY_ACTIVE_USERS_SQL})
SELECT activity_date, dau,
       CASE WHEN dau < 50000 THEN 0.40 WHEN dau <= 500000 THEN 0.30 ELSE 0.20 END::DOUBLE
         AS review_threshold,
       CASE WHEN dau > 500000 THEN 0.90 END::DOUBLE AS auto_ban_threshold
FROM dau
"""


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Install cohorts with day-1, day-7 and day-30 retention."""
    return E.retention_cohorts(_t(spark, root, "users"), _t(spark, root, "sessions"))


_COHORTS_CTE = """
ud AS (
  SELECT DISTINCT user_id, CAST(session_start_ts AS DATE) AS d FROM sessions
  WHERE user_id IS NOT NULL AND session_start_ts IS NOT NULL
),
cu AS (SELECT user_id, install_date FROM users WHERE install_date IS NOT NULL),
hits AS (
  SELECT cu.install_date,
         count(*) FILTER (WHERE ud.d - cu.install_date = 1) AS d1,
         count(*) FILTER (WHERE ud.d - cu.install_date = 7) AS d7,
         count(*) FILTER (WHERE ud.d - cu.install_date = 30) AS d30
  FROM ud JOIN cu USING (user_id) GROUP BY 1
),
cohorts AS (
  SELECT c.install_date AS cohort_date, c.installs,
         coalesce(h.d1, 0) AS d1_retained, coalesce(h.d7, 0) AS d7_retained,
         coalesce(h.d30, 0) AS d30_retained,
         coalesce(h.d1, 0) / c.installs AS d1_retention_rate,
         coalesce(h.d7, 0) / c.installs AS d7_retention_rate,
         coalesce(h.d30, 0) / c.installs AS d30_retention_rate
  FROM (SELECT install_date, count(*) AS installs FROM cu GROUP BY 1) c
  LEFT JOIN hits h USING (install_date)
)"""

RETENTION_COHORTS_SQL = f"WITH {_COHORTS_CTE} SELECT * FROM cohorts"


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Retention rates of cohorts old enough for the 30-day horizon."""
    return E.retention_matrix(E.retention_cohorts(_t(spark, root, "users"), _t(spark, root, "sessions")))


RETENTION_MATRIX_SQL = f"""
WITH {_COHORTS_CTE},
b AS (SELECT max(cohort_date) - 30 AS cutoff, min(cohort_date) AS mn FROM cohorts)
SELECT cohort_date, d1_retention_rate AS d1, d7_retention_rate AS d7, d30_retention_rate AS d30
FROM cohorts, b WHERE cohort_date <= cutoff OR mn > cutoff
"""


def engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Installed, any session, spent soft currency, made a purchase: four user counts."""
    return E.engagement_funnel(_t(spark, root, "users"), _t(spark, root, "sessions"),
                               _t(spark, root, "economy_events"))


_FUNNEL_CTE = """
funnel AS (
  SELECT 1 AS step_order, 'Installed' AS step, (SELECT count(*) FROM users) AS users
  UNION ALL SELECT 2, 'Any session', (SELECT count(DISTINCT user_id) FROM sessions)
  UNION ALL SELECT 3, 'Spent soft currency',
    (SELECT count(DISTINCT user_id) FROM economy_events WHERE event_type = 'spend_soft')
  UNION ALL SELECT 4, 'Made IAP',
    (SELECT count(DISTINCT user_id) FROM economy_events WHERE event_type = 'iap_purchase')
)"""

ENGAGEMENT_FUNNEL_SQL = f"WITH {_FUNNEL_CTE} SELECT step_order, step, CAST(users AS BIGINT) AS users FROM funnel"


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Funnel steps with share of installed users and drop-off from the step before."""
    return E.funnel_dropoff(engagement_funnel(spark, root))


FUNNEL_DROPOFF_SQL = f"""
WITH {_FUNNEL_CTE}
SELECT step_order, step, CAST(users AS BIGINT) AS users,
       CASE WHEN first_value(users) OVER w = 0 THEN NULL
            ELSE users / first_value(users) OVER w END AS pct_of_installed,
       CASE WHEN step_order = 1 THEN 0.0
            WHEN lag(users) OVER w = 0 THEN NULL
            ELSE 1 - users / lag(users) OVER w END AS drop_off_pct
FROM funnel WINDOW w AS (ORDER BY step_order)
"""


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight headline economy figures as (metric, value) rows."""
    cohorts = E.retention_cohorts(_t(spark, root, "users"), _t(spark, root, "sessions"))
    return E.kpi_summary(_arpu(spark, root), cohorts)


KPI_SUMMARY_SQL = f"""
WITH {_ARPU_CTE}, {_COHORTS_CTE},
a AS (SELECT avg(dau) AS avg_dau, sum(total_revenue) AS rev, sum(dau) AS sd, sum(payers) AS sp FROM arpu),
c AS (SELECT avg(d1_retention_rate) AS r1, avg(d7_retention_rate) AS r7, avg(d30_retention_rate) AS r30
      FROM cohorts)
SELECT * FROM (
  SELECT 'avg_dau' AS metric, CAST(avg_dau AS DOUBLE) AS value FROM a
  UNION ALL SELECT 'total_revenue', CAST(rev AS DOUBLE) FROM a
  UNION ALL SELECT 'overall_arpu', CASE WHEN sd = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / sd END FROM a
  UNION ALL SELECT 'overall_arppu', CASE WHEN sp = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / sp END FROM a
  UNION ALL SELECT 'payer_conversion', CASE WHEN sd = 0 THEN NULL ELSE CAST(sp AS DOUBLE) / sd END FROM a
  UNION ALL SELECT 'avg_d1_retention', r1 FROM c
  UNION ALL SELECT 'avg_d7_retention', r7 FROM c
  UNION ALL SELECT 'avg_d30_retention', r30 FROM c)
"""


def daily_installs(spark: SparkSession, root: str) -> DataFrame:
    """Users installing on each date."""
    return E.daily_installs(_t(spark, root, "users"))


DAILY_INSTALLS_SQL = """
SELECT install_date, count(*) AS installs FROM users WHERE install_date IS NOT NULL GROUP BY 1
"""


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each session once, with fractional minutes and its start date."""
    return E.session_durations(_t(spark, root, "sessions"))


_DURATIONS_CTE = """
durations AS (
  SELECT session_id, user_id, session_start_ts, session_end_ts,
         date_diff('microsecond', session_start_ts, session_end_ts) / 60000000.0 AS duration_min,
         CAST(session_start_ts AS DATE) AS session_date
  FROM (SELECT DISTINCT ON (session_id) * FROM sessions)
)"""

SESSION_DURATIONS_SQL = f"WITH {_DURATIONS_CTE} SELECT * FROM durations"


def avg_session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean session length in minutes over all sessions."""
    return E.avg_session_duration(E.session_durations(_t(spark, root, "sessions")))


AVG_SESSION_DURATION_SQL = f"""
WITH {_DURATIONS_CTE}
SELECT avg(duration_min) AS avg_duration_min, count(duration_min) AS sessions_counted FROM durations
"""


def sessions_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions of each user seen in the session feed."""
    return E.sessions_per_user(_t(spark, root, "sessions"))


SESSIONS_PER_USER_SQL = """
SELECT user_id, count(DISTINCT session_id) AS sessions FROM sessions
WHERE user_id IS NOT NULL GROUP BY 1
"""


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions started on each date."""
    return E.daily_sessions(_t(spark, root, "sessions"))


DAILY_SESSIONS_SQL = """
SELECT CAST(session_start_ts AS DATE) AS session_date, count(DISTINCT session_id) AS session_count
FROM sessions WHERE session_start_ts IS NOT NULL GROUP BY 1
"""


def item_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of item-carrying events by catalogue item type."""
    return E.item_type_mix(_t(spark, root, "economy_events"), _t(spark, root, "shop_items"))


ITEM_TYPE_MIX_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM economy_events WHERE item_id IS NOT NULL),
t AS (SELECT i.item_type, count(*) AS n FROM ev JOIN shop_items i ON i.item_id = ev.item_id
      WHERE i.item_type IS NOT NULL GROUP BY 1)
SELECT item_type, n, 100.0 * n / sum(n) OVER () AS pct FROM t
"""


def iap_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of positive purchase amounts."""
    return E.iap_revenue_summary(_t(spark, root, "economy_events"), reuse_values=True)


IAP_REVENUE_SUMMARY_SQL = """
WITH v AS (SELECT revenue_usd AS x FROM (SELECT DISTINCT ON (event_id) * FROM economy_events
           WHERE event_type = 'iap_purchase' AND revenue_usd > 0))
SELECT count(x) AS count, round_even(avg(CAST(x AS DOUBLE)), 2) AS mean,
       round_even(stddev_samp(CAST(x AS DOUBLE)), 2) AS std,
       CAST(min(x) AS DOUBLE) AS min,
       round_even(quantile_cont(CAST(x AS DOUBLE), 0.25), 2) AS p25,
       round_even(quantile_cont(CAST(x AS DOUBLE), 0.5), 2) AS p50,
       round_even(quantile_cont(CAST(x AS DOUBLE), 0.75), 2) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM v
"""


def lifetime_payer_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of registered users who ever purchased."""
    return E.lifetime_payer_conversion(_t(spark, root, "users"), _t(spark, root, "economy_events"))


LIFETIME_PAYER_CONVERSION_SQL = """
SELECT p.payers, u.total_users,
       CASE WHEN u.total_users = 0 THEN NULL ELSE p.payers / u.total_users END AS rate
FROM (SELECT count(DISTINCT user_id) AS payers FROM economy_events WHERE event_type = 'iap_purchase') p,
     (SELECT count(*) AS total_users FROM users) u
"""


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Users, payers, revenue and ARPU by country, platform and acquisition channel."""
    return E.revenue_by_segment(_t(spark, root, "users"), _t(spark, root, "economy_events"))


REVENUE_BY_SEGMENT_SQL = f"""
WITH {_PURCHASES_SQL},
spend AS (SELECT user_id, coalesce(sum(revenue_usd), 0) AS rev FROM purchases
          WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT users.*, spend.rev FROM users LEFT JOIN spend USING (user_id)),
long AS (
  SELECT 'country' AS dimension, country AS value, rev FROM u
  UNION ALL SELECT 'platform', platform, rev FROM u
  UNION ALL SELECT 'acquisition_channel', acquisition_channel, rev FROM u)
SELECT dimension, value, count(*) AS users, count(rev) AS payers,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(rev), 0) AS DOUBLE) / count(*) AS arpu
FROM long GROUP BY 1, 2
"""


def cohort_spend_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per installed user, by install cohort and day since install."""
    return E.cohort_spend_curve(_t(spark, root, "users"), _t(spark, root, "economy_events"))


COHORT_SPEND_CURVE_SQL = f"""
WITH {_PURCHASES_SQL},
c AS (SELECT install_date AS cohort_date, count(*) AS installs FROM users WHERE install_date IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(max(event_ts) AS DATE) AS last_day FROM economy_events),
g AS (SELECT cohort_date, installs, unnest(range(0, last_day - cohort_date + 1)) AS day FROM c, l),
b AS (SELECT u.install_date AS cohort_date, p.user_id, CAST(p.event_ts AS DATE) AS d, p.revenue_usd
      FROM purchases p JOIN users u USING (user_id) WHERE p.event_ts IS NOT NULL)
SELECT g.cohort_date, CAST(g.day AS INTEGER) AS day, g.installs, count(DISTINCT b.user_id) AS payers,
       CAST(coalesce(sum(b.revenue_usd), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(b.revenue_usd), 0) AS DOUBLE) / g.installs AS revenue_per_install
FROM g LEFT JOIN b ON b.cohort_date = g.cohort_date AND b.d <= g.cohort_date + CAST(g.day AS INTEGER)
GROUP BY 1, 2, 3
"""


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Uses, users, soft currency spent and revenue for every catalogue item."""
    return E.item_performance(_t(spark, root, "shop_items"), _t(spark, root, "economy_events"))


ITEM_PERFORMANCE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM economy_events
            WHERE event_type IN ('spend_soft', 'iap_purchase') AND item_id IS NOT NULL),
per AS (SELECT item_id, count(*) AS uses, count(DISTINCT user_id) AS users,
               -coalesce(sum(soft_delta) FILTER (WHERE event_type = 'spend_soft'), 0) AS soft_spent,
               coalesce(sum(revenue_usd) FILTER (WHERE event_type = 'iap_purchase'), 0) AS revenue
        FROM ev GROUP BY 1)
SELECT i.item_id, i.item_type, coalesce(p.uses, 0) AS uses, coalesce(p.users, 0) AS users,
       CAST(coalesce(p.soft_spent, 0) AS BIGINT) AS soft_spent,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM shop_items i LEFT JOIN per p USING (item_id)
"""


def offer_targets(spark: SparkSession, root: str) -> DataFrame:
    """Soft-currency spenders who never purchased, with their soft-currency activity."""
    return E.offer_targets(_t(spark, root, "economy_events"))


OFFER_TARGETS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM economy_events WHERE user_id IS NOT NULL)
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'spend_soft') AS spend_events,
       CAST(-coalesce(sum(soft_delta) FILTER (WHERE event_type = 'spend_soft'), 0) AS BIGINT) AS soft_spent,
       count(*) FILTER (WHERE event_type = 'earn_soft') AS earn_events,
       CAST(coalesce(sum(soft_delta) FILTER (WHERE event_type = 'earn_soft'), 0) AS BIGINT) AS soft_earned,
       max(event_ts) FILTER (WHERE event_type = 'spend_soft') AS last_spend_ts
FROM ev GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'spend_soft') > 0
   AND count(*) FILTER (WHERE event_type = 'iap_purchase') = 0
"""


def sessions_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin equal-width histogram of sessions per user."""
    return E.histogram(E.sessions_per_user(_t(spark, root, "sessions")), "sessions", 30)


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin equal-width histogram of positive session durations in minutes."""
    d = E.positive_durations(E.session_durations(_t(spark, root, "sessions")))
    return E.histogram(d, "duration_min", 30)


def iap_revenue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20-bin equal-width histogram of positive purchase amounts."""
    return E.histogram(E.iap_revenue_values(_t(spark, root, "economy_events")), "revenue_usd", 20)


def session_duration_kde(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of positive session durations on a 200-point grid."""
    d = E.positive_durations(E.session_durations(_t(spark, root, "sessions")))
    return E.kde(d, "duration_min", 200)


SESSION_DURATION_KDE_SQL = f"""
WITH {_DURATIONS_CTE},
v AS (SELECT duration_min AS x FROM durations WHERE duration_min > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM v),
g AS (SELECT k, mn + (mx - mn) * (k - 1) / 199.0 AS x, n, h
      FROM s, range(1, 201) r(k) WHERE n >= 2 AND h > 0)
SELECT CAST(g.k AS INTEGER) AS k, g.x,
       sum(exp(-pow(g.x - v.x, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.k, g.x, g.n, g.h
"""


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of positive session durations."""
    return E.approx_duration_quantiles(E.session_durations(_t(spark, root, "sessions")))


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b FROM v
      HAVING count(x) > 0),
g AS (SELECT CAST(k AS INTEGER) AS bin, a + (k - 1) * ((b - a) / {bins}.0) AS lo,
             CASE WHEN k = {bins} THEN b ELSE a + k * ((b - a) / {bins}.0) END AS hi
      FROM s, range(1, {bins + 1}) r(k))
SELECT g.bin, g.lo, g.hi,
       (SELECT count(*) FROM v WHERE v.x >= g.lo AND (v.x < g.hi OR (g.bin = {bins} AND v.x <= g.hi)))
         AS n
FROM g
"""


SESSIONS_PER_USER_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(count(DISTINCT session_id) AS DOUBLE) AS x FROM sessions "
    "WHERE user_id IS NOT NULL GROUP BY user_id", 30)

SESSION_DURATION_HISTOGRAM_SQL = _histogram_sql(
    f"WITH {_DURATIONS_CTE} SELECT duration_min AS x FROM durations WHERE duration_min > 0", 30)

IAP_REVENUE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(revenue_usd AS DOUBLE) AS x FROM (SELECT DISTINCT ON (event_id) * FROM economy_events "
    "WHERE event_type = 'iap_purchase' AND revenue_usd > 0)", 20)


def soft_currency_depletion(spark: SparkSession, root: str) -> DataFrame:
    """Events in which a user's soft currency runs out, as moments for a currency offer."""
    return depletions(running_balances(read_table(spark, root, "economy_events")))


SOFT_CURRENCY_DEPLETION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM economy_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
b AS (SELECT *, CAST(coalesce(soft_delta, 0) AS BIGINT) AS change,
             CAST(sum(coalesce(soft_delta, 0)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS after
      FROM e)
SELECT event_id, user_id, event_ts, item_id, after - change AS balance_before, after AS balance_after FROM b
WHERE after - change > 0 AND after <= 0
"""


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of revenue that the highest-spending payers bring, for each percentage of them."""
    return monetisation.revenue_concentration(_t(spark, root, "economy_events"))


REVENUE_CONCENTRATION_SQL = f"""
WITH {_PURCHASES_SQL},
payers AS (SELECT user_id, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(28,2)) AS spent
           FROM purchases WHERE user_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT spent, row_number() OVER (ORDER BY spent DESC) AS place, count(*) OVER () AS n FROM payers)
SELECT CAST(p AS INTEGER) AS top_pct, count(*) AS payers, CAST(sum(spent) AS DECIMAL(28,2)) AS revenue,
       min(spent) AS min_revenue,
       CAST(sum(spent) AS DOUBLE) / nullif((SELECT CAST(sum(spent) AS DOUBLE) FROM payers), 0) AS revenue_share
FROM range(1, 101) AS steps(p) JOIN ranked ON place <= (p * n + 99) // 100 GROUP BY p
"""


def session_progression(spark: SparkSession, root: str) -> DataFrame:
    """After which session users stop coming back within 48 hours, and in which they first buy."""
    return monetisation.session_progression(_t(spark, root, "sessions"), _t(spark, root, "economy_events"))


SESSION_PROGRESSION_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions WHERE user_id IS NOT NULL AND session_start_ts IS NOT NULL),
placed AS (SELECT user_id, session_id, session_start_ts, row_number() OVER w AS position,
                  lead(session_start_ts) OVER w AS next_start
           FROM s WINDOW w AS (PARTITION BY user_id ORDER BY session_start_ts, session_id)),
first AS (SELECT user_id, min(position) AS position FROM placed
          WHERE session_id IN (SELECT session_id FROM economy_events WHERE event_type = 'iap_purchase') GROUP BY 1)
SELECT CAST(position AS INTEGER) AS position, count(*) AS users,
       count(*) FILTER (WHERE next_start <= session_start_ts + INTERVAL 48 HOURS) AS returned_48h,
       count(*) FILTER (WHERE next_start <= session_start_ts + INTERVAL 48 HOURS) / count(*) AS return_rate,
       count(first.user_id) AS first_buyers
FROM placed LEFT JOIN first USING (user_id, position) GROUP BY 1
"""


def offer_experiment(spark: SparkSession, root: str, days: int = 30, experiment: str = "first_purchase") -> DataFrame:
    """Compare later purchases of two arms of non-paying spenders over the last ``days`` days.

    Stores who is in which arm as ``curated.offer_experiment_arms``.
    """
    events, warehouse = _t(spark, root, "economy_events"), Warehouse(spark)
    start = F.lit(events.agg(F.date_sub(F.to_date(F.max("event_ts")), days)).first()[0]).cast("date")
    warehouse.replace_table(monetisation.offer_arms(events, start, experiment), "curated", "offer_experiment_arms")
    return monetisation.offer_results(warehouse.read_table("curated", "offer_experiment_arms"), events, start)


OFFER_EXPERIMENT_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) *, CAST(event_ts AS DATE) AS day FROM economy_events WHERE user_id IS NOT NULL),
start AS (SELECT CAST(max(event_ts) AS DATE) - 30 AS d FROM economy_events),
arms AS (SELECT user_id, CASE WHEN md5('first_purchase:' || user_id) < '8' THEN 'control' ELSE 'offer' END AS arm
         FROM ev, start WHERE day <= d GROUP BY 1
         HAVING bool_or(event_type = 'spend_soft') AND NOT coalesce(bool_or(event_type = 'iap_purchase'), false)),
later AS (SELECT user_id, coalesce(sum(revenue_usd), 0) AS spent FROM ev, start
          WHERE day > d AND event_type = 'iap_purchase' GROUP BY 1),
totals AS (SELECT a.arm, count(arms.user_id) AS users, count(later.user_id) AS buyers,
                  CAST(coalesce(sum(spent), 0) AS DECIMAL(28,2)) AS revenue,
                  count(later.user_id) / nullif(count(arms.user_id), 0) AS conversion
           FROM (VALUES ('control'), ('offer')) AS a(arm) LEFT JOIN arms USING (arm) LEFT JOIN later USING (user_id) GROUP BY 1),
gap AS (SELECT o.conversion - c.conversion AS d,
               1.96 * sqrt(o.conversion * (1 - o.conversion) / o.users + c.conversion * (1 - c.conversion) / c.users) AS e
        FROM totals o, totals c WHERE o.arm = 'offer' AND c.arm = 'control')
SELECT totals.*, CASE WHEN arm = 'offer' THEN d END AS difference, CASE WHEN arm = 'offer' THEN d - e END AS ci_low,
       CASE WHEN arm = 'offer' THEN d + e END AS ci_high
FROM totals, gap
"""
