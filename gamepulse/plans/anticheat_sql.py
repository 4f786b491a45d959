"""Reference SQL for the anti-cheat jobs, over the feed tables registered as views.

Rounding of means uses exact integer arithmetic (half away from zero), the
same rule the Spark operators implement.
"""

from __future__ import annotations

MATCH_COLS = ("match_id, player_id, match_date, kills, deaths, assists, accuracy, headshot_rate, "
              "avg_reaction_time_ms, shots_fired, damage_dealt, movement_speed_avg, "
              "play_duration_seconds, is_cheater")


def rhu(num: str, den: str, digits: int) -> str:
    """SQL: round num/den (exact integers) to ``digits`` decimals, halves away from zero."""
    n = f"(CAST(({num}) AS HUGEINT) * {10 ** digits})"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / {10 ** digits}.0 END)")


def mean_sql(col: str, scale: int, digits: int) -> str:
    return rhu(f"sum({col}) * {10 ** scale}", f"count({col}) * {10 ** scale}", digits)


def feature_aggs_sql(with_sd: bool) -> str:
    kd = rhu("sum(kills) * count(deaths)", "count(kills) * sum(deaths)", 4)
    parts = [
        "count(*) AS matches_played",
        f"{mean_sql('kills', 0, 2)} AS avg_kills",
        f"{mean_sql('deaths', 0, 2)} AS avg_deaths",
        f"{kd} AS kd_ratio",
        f"{mean_sql('accuracy', 4, 4)} AS avg_accuracy",
    ]
    if with_sd:
        parts.append("round(stddev_samp(CAST(accuracy AS DOUBLE)), 6) AS stddev_accuracy")
    parts += [f"{mean_sql('headshot_rate', 4, 4)} AS avg_headshot_rate",
              f"{mean_sql('avg_reaction_time_ms', 1, 2)} AS avg_reaction_time_ms"]
    if with_sd:
        parts.append("round(stddev_samp(CAST(avg_reaction_time_ms AS DOUBLE)), 4) AS stddev_reaction_time_ms")
    parts += [f"{mean_sql('damage_dealt', 0, 2)} AS avg_damage_dealt",
              "max(CAST(is_cheater AS INTEGER)) AS cheater_flag"]
    return ",\n  ".join(parts)


def last_n_cte(source: str = "match_events", n: int = 10) -> str:
    return f"""
lastn AS (
  SELECT {MATCH_COLS}, CAST(recency AS INTEGER) AS recency FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_id ASC) AS recency
    FROM (SELECT DISTINCT ON (match_id) * FROM {source} WHERE match_date IS NOT NULL))
  WHERE recency <= {n}
)"""


def last10_cte(source: str = "match_events") -> str:
    return f"""{last_n_cte(source)},
f10 AS (SELECT player_id,
  {feature_aggs_sql(True)}
  FROM lastn GROUP BY player_id)"""


def engineered_cte(source: str = "match_events") -> str:
    return f"""{last10_cte(source)},
st AS (SELECT avg(avg_accuracy) AS m_a, stddev_pop(avg_accuracy) AS s_a,
              avg(avg_headshot_rate) AS m_h, stddev_pop(avg_headshot_rate) AS s_h,
              avg(avg_reaction_time_ms) AS m_r, stddev_pop(avg_reaction_time_ms) AS s_r FROM f10),
z AS (SELECT f10.*,
        CASE WHEN s_a <> 0 THEN (avg_accuracy - m_a) / s_a END AS accuracy_z_score,
        CASE WHEN s_h <> 0 THEN (avg_headshot_rate - m_h) / s_h END AS headshot_z_score,
        -(CASE WHEN s_r <> 0 THEN (avg_reaction_time_ms - m_r) / s_r END) AS reaction_z_score
      FROM f10, st),
eng AS (SELECT z.*, accuracy_z_score + headshot_z_score + reaction_z_score AS suspicion_score,
          CASE WHEN stddev_accuracy < 0.05 AND stddev_reaction_time_ms < 20 THEN 1 ELSE 0 END AS consistency_flag
        FROM z)"""


PLAYER_FEATURES_ALL_SQL = f"""
SELECT player_id,
  {feature_aggs_sql(False)}
FROM (SELECT DISTINCT ON (match_id) * FROM match_events) GROUP BY player_id
"""

LAST_N_MATCHES_SQL = f"WITH {last_n_cte()} SELECT * FROM lastn"

PLAYER_FEATURES_LAST10_SQL = f"WITH {last10_cte()} SELECT * FROM f10"

PLAYER_FEATURE_BUILD_SQL = f"WITH {engineered_cte()} SELECT * FROM eng"

TOP_BY_ACCURACY_SQL = f"""
WITH {last10_cte()}
SELECT CAST(row_number() OVER (ORDER BY avg_accuracy DESC, avg_reaction_time_ms ASC NULLS LAST, player_id) AS INTEGER)
         AS rank, player_id, avg_accuracy, avg_headshot_rate, avg_reaction_time_ms, kd_ratio,
       matches_played, cheater_flag
FROM f10 WHERE avg_accuracy IS NOT NULL
ORDER BY avg_accuracy DESC, avg_reaction_time_ms ASC NULLS LAST, player_id LIMIT 10
"""

TOP_BY_SUSPICION_SQL = f"""
WITH {engineered_cte()}
SELECT CAST(row_number() OVER (ORDER BY suspicion_score DESC, player_id) AS INTEGER) AS rank, player_id,
       avg_accuracy, avg_headshot_rate, avg_reaction_time_ms, round_even(suspicion_score, 3) AS suspicion_score,
       consistency_flag, cheater_flag
FROM eng WHERE suspicion_score IS NOT NULL ORDER BY suspicion_score DESC, player_id LIMIT 20
"""

_RULE = "(avg_accuracy > 0.65 AND avg_headshot_rate > 0.60 AND avg_reaction_time_ms < 100)"

RULE_FLAGS_SQL = f"""
WITH {last10_cte()}
SELECT player_id, avg_accuracy, avg_headshot_rate, avg_reaction_time_ms, matches_played, cheater_flag
FROM f10 WHERE {_RULE}
"""


def rolling_cte(source: str = "match_events") -> str:
    w = "OVER (PARTITION BY player_id ORDER BY match_date ASC, match_id DESC ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    return f"""
rolling AS (
  SELECT match_id, player_id, match_date, window_matches, mean_accuracy, mean_headshot_rate,
         mean_reaction_time_ms,
         coalesce(mean_accuracy > 0.65 AND mean_headshot_rate > 0.60 AND mean_reaction_time_ms < 100, false)
           AS flagged
  FROM (
    SELECT match_id, player_id, match_date, CAST(count(*) {w} AS INTEGER) AS window_matches,
      {rhu(f"sum(accuracy) {w} * 10000", f"count(accuracy) {w} * 10000", 4)} AS mean_accuracy,
      {rhu(f"sum(headshot_rate) {w} * 10000", f"count(headshot_rate) {w} * 10000", 4)} AS mean_headshot_rate,
      {rhu(f"sum(avg_reaction_time_ms) {w} * 10", f"count(avg_reaction_time_ms) {w} * 10", 2)}
        AS mean_reaction_time_ms
    FROM (SELECT DISTINCT ON (match_id) * FROM {source} WHERE match_date IS NOT NULL)))"""


ROLLING_RULE_FLAGS_SQL = f"WITH {rolling_cte()} SELECT * FROM rolling"

LEGIT_BOUNDS_SQL = f"""
WITH {last10_cte()}, l AS (SELECT * FROM f10 WHERE cheater_flag = 0)
SELECT 'avg_accuracy' AS feature, 0.95::DOUBLE AS p, quantile_cont(avg_accuracy, 0.95) AS bound,
       count(avg_accuracy) AS n FROM l
UNION ALL SELECT 'avg_headshot_rate', 0.95, quantile_cont(avg_headshot_rate, 0.95), count(avg_headshot_rate) FROM l
UNION ALL SELECT 'avg_reaction_time_ms', 0.05, quantile_cont(avg_reaction_time_ms, 0.05),
       count(avg_reaction_time_ms) FROM l
"""

_TREND_CTE = f"""{engineered_cte()}, {rolling_cte()},
trend AS (
  SELECT player_id, week_start, mean_accuracy, mean_headshot_rate, mean_reaction_time_ms,
         CASE WHEN s_a <> 0 THEN (mean_accuracy - m_a) / s_a END
         + CASE WHEN s_h <> 0 THEN (mean_headshot_rate - m_h) / s_h END
         - CASE WHEN s_r <> 0 THEN (mean_reaction_time_ms - m_r) / s_r END AS suspicion_score
  FROM (SELECT *, CAST(date_trunc('week', match_date) AS DATE) AS week_start,
               row_number() OVER (PARTITION BY player_id, date_trunc('week', match_date)
                                  ORDER BY match_date DESC, match_id ASC) AS rn FROM rolling), st
  WHERE rn = 1)"""

SUSPICION_TREND_SQL = f"WITH {_TREND_CTE} SELECT * FROM trend"

SCORE_DRIFT_SQL = f"""
WITH {_TREND_CTE},
wk AS (SELECT week_start, count(*) AS players, quantile_cont(suspicion_score, 0.95) AS p95
       FROM trend WHERE suspicion_score IS NOT NULL GROUP BY 1)
SELECT week_start, players, p95, p95 - lag(p95) OVER (ORDER BY week_start) AS change FROM wk
"""

SCORE_DRIFT_ALERTS_SQL = f"SELECT * FROM ({SCORE_DRIFT_SQL}) WHERE abs(change) > 0.25"

TRAINING_WINDOW_FEATURES_SQL = f"""
WITH win AS (SELECT * FROM match_events
             WHERE match_date > (SELECT max(match_date) FROM match_events) - 90
               AND match_date <= (SELECT max(match_date) FROM match_events)
               AND is_cheater IS NOT NULL),
{engineered_cte('win')}
SELECT * FROM eng
"""

CLASS_BALANCE_SQL = f"""
WITH {last10_cte()},
c AS (SELECT count(*) FILTER (WHERE cheater_flag = 0) AS n0, count(*) FILTER (WHERE cheater_flag = 1) AS n1 FROM f10)
SELECT 0 AS label, 'Legit' AS label_name, n0 AS n, coalesce({rhu('n0 * 100', 'n0 + n1', 1)}, 0.0) AS pct FROM c
UNION ALL
SELECT 1, 'Cheater', n1, coalesce({rhu('n1 * 100', 'n0 + n1', 1)}, 0.0) FROM c
"""

FEATURE_COLS = ["matches_played", "avg_kills", "avg_deaths", "kd_ratio", "avg_accuracy", "stddev_accuracy",
                "avg_headshot_rate", "avg_reaction_time_ms", "stddev_reaction_time_ms", "avg_damage_dealt",
                "cheater_flag"]

FEATURE_DESCRIBE_SQL = f"WITH {last10_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM f10"
    for c in FEATURE_COLS)

BOX_FEATURES = ["avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms", "kd_ratio"]

FEATURE_BOX_STATS_SQL = f"""
WITH {last10_cte()},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, cheater_flag AS label, CAST({c} AS DOUBLE) AS v FROM f10"
                              for c in BOX_FEATURES)}),
q AS (SELECT feature, label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2)
SELECT q.feature, q.label, CASE q.label WHEN 0 THEN 'Legit' ELSE 'Cheater' END AS label_name,
       q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN long l ON l.feature = q.feature AND l.label = q.label AND l.v IS NOT NULL
GROUP BY q.feature, q.label, q1, median, q3
"""


def _corr_cell(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        return f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    sa = f"stddev_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {both})"
    sb = f"stddev_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {both})"
    cov = f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {both})"
    return f"CASE WHEN {sa} > 0 AND {sb} > 0 THEN {cov} / ({sa} * {sb}) END"


FEATURE_CORRELATION_MATRIX_SQL = f"WITH {last10_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({_corr_cell(a, b)} AS DOUBLE) AS r FROM f10"
    for a in FEATURE_COLS for b in FEATURE_COLS)

CONSISTENCY_LABEL_CROSSTAB_SQL = f"""
WITH {engineered_cte()}, e AS (SELECT * FROM eng WHERE cheater_flag IS NOT NULL)
SELECT 0 AS consistency_flag, 'Not consistent' AS consistency_label,
       count(*) FILTER (WHERE consistency_flag = 0 AND cheater_flag = 0) AS legit,
       count(*) FILTER (WHERE consistency_flag = 0 AND cheater_flag = 1) AS cheater FROM e
UNION ALL
SELECT 1, 'Consistent', count(*) FILTER (WHERE consistency_flag = 1 AND cheater_flag = 0),
       count(*) FILTER (WHERE consistency_flag = 1 AND cheater_flag = 1) FROM e
"""

DENSITY_FEATURES = ["avg_accuracy", "avg_headshot_rate", "avg_reaction_time_ms", "kd_ratio", "suspicion_score"]

FEATURE_DENSITY_BY_CLASS_SQL = f"""
WITH {engineered_cte()},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, cheater_flag AS label, CAST({c} AS DOUBLE) AS x FROM eng"
                              for c in DENSITY_FEATURES)}),
v AS (SELECT * FROM long WHERE x IS NOT NULL AND label IS NOT NULL),
s AS (SELECT feature, label, count(*) AS cn,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b FROM v GROUP BY 1, 2),
g AS (SELECT feature, label, cn, CAST(k AS INTEGER) AS bin, a + (k - 1) * ((b - a) / 40.0) AS lo,
             CASE WHEN k = 40 THEN b ELSE a + k * ((b - a) / 40.0) END AS hi FROM s, range(1, 41) r(k)),
c AS (SELECT g.feature, g.label, g.bin, g.lo, g.hi, g.cn,
             count(v.x) AS n
      FROM g LEFT JOIN v ON v.feature = g.feature AND v.label = g.label
           AND v.x >= g.lo AND (v.x < g.hi OR (g.bin = 40 AND v.x <= g.hi))
      GROUP BY 1, 2, 3, 4, 5, 6)
SELECT feature, CAST(label AS INTEGER) AS label, bin, lo, hi, n, n / (cn * (hi - lo)) AS density FROM c
"""

_RULE_CM_CTE = f"""{last10_cte()},
rp AS (SELECT cheater_flag AS actual, CASE WHEN {_RULE} THEN 1 ELSE 0 END AS predicted
       FROM f10 WHERE cheater_flag IS NOT NULL),
cm AS (SELECT a.actual, p.predicted,
              (SELECT count(*) FROM rp WHERE rp.actual = a.actual AND rp.predicted = p.predicted) AS n
       FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
k AS (SELECT sum(n) FILTER (WHERE actual = 1 AND predicted = 1)::DOUBLE AS tp,
             sum(n) FILTER (WHERE actual = 0 AND predicted = 1)::DOUBLE AS fp,
             sum(n) FILTER (WHERE actual = 1 AND predicted = 0)::DOUBLE AS fn,
             sum(n) FILTER (WHERE actual = 0 AND predicted = 0)::DOUBLE AS tn FROM cm)"""

RULE_CONFUSION_MATRIX_SQL = f"WITH {_RULE_CM_CTE} SELECT actual, predicted, n FROM cm"


def _d(num: str, den: str) -> str:
    return f"coalesce(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END, 0.0)"


RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH {_RULE_CM_CTE},
m AS (SELECT *, {_d('tp', 'tp + fp')} AS p1, {_d('tp', 'tp + fn')} AS r1,
             {_d('tn', 'tn + fn')} AS p0, {_d('tn', 'tn + fp')} AS r0, tn + fp + fn + tp AS tot FROM k),
f AS (SELECT *, {_d('2 * p1 * r1', 'p1 + r1')} AS f1_1, {_d('2 * p0 * r0', 'p0 + r0')} AS f1_0 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, CAST(fn + tp AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, {_d('tp + tn', 'tot')}, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', {_d('p0 * (tn + fp) + p1 * (fn + tp)', 'tot')},
       {_d('r0 * (tn + fp) + r1 * (fn + tp)', 'tot')}, {_d('f1_0 * (tn + fp) + f1_1 * (fn + tp)', 'tot')},
       CAST(tot AS BIGINT) FROM f
"""

RULE_POSITIVE_METRICS_SQL = f"""
WITH {_RULE_CM_CTE},
m AS (SELECT {_d('tp', 'tp + fp')} AS p, {_d('tp', 'tp + fn')} AS r FROM k)
SELECT round_even(p, 4) AS precision, round_even(r, 4) AS recall, round_even({_d('2 * p * r', 'p + r')}, 4) AS f1
FROM m
"""

_SCORED_CTE = f"""{engineered_cte()},
sc AS (SELECT cheater_flag AS label, round(suspicion_score, 9) AS score FROM eng
       WHERE cheater_flag IS NOT NULL AND suspicion_score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM sc),
pts AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM sc GROUP BY score),
cum AS (SELECT score, pos, neg,
               sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               row_number() OVER (ORDER BY score DESC) - 1 AS idx,
               lead(pos) OVER (ORDER BY score DESC) AS npos, lead(neg) OVER (ORDER BY score DESC) AS nneg
        FROM pts)"""

SUSPICION_ROC_CURVE_SQL = f"""
WITH {_SCORED_CTE},
kept AS (SELECT * FROM cum WHERE idx = 0 OR npos IS NULL OR pos <> npos OR neg <> nneg)
SELECT 0 AS point, NULL::DOUBLE AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS tpr
FROM tot WHERE P + N > 0
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score,
       CASE WHEN P > 0 AND N > 0 THEN fp / N END, CASE WHEN P > 0 AND N > 0 THEN tp / P END
FROM kept, tot
"""

SUSPICION_ROC_AUC_SQL = f"""
WITH {_SCORED_CTE}
SELECT CASE WHEN P > 0 AND N > 0 THEN
         (SELECT sum(neg * ((tp - pos) + pos / 2.0)) FROM cum) / (P * N) END AS auc,
       P AS positives, N AS negatives FROM tot
"""

SUSPICION_PR_CURVE_SQL = f"""
WITH {_SCORED_CTE}
SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN 1.0 ELSE tp / P END AS recall,
       P / (P + N) AS baseline FROM cum, tot
UNION ALL
SELECT NULL, 1.0, 0.0, P / (P + N) FROM tot WHERE P + N > 0
"""

SUSPICION_AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED_CTE}
SELECT CASE WHEN P > 0 THEN (SELECT sum(pos / P * (tp / (tp + fp))) FROM cum, tot) END AS ap FROM tot
"""

SUSPICION_THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED_CTE},
c AS (SELECT CAST(x AS INTEGER) AS cutoff FROM range(-5, 16) r(x)),
s AS (SELECT cutoff, count(sc.score) AS q, count(sc.score) FILTER (WHERE label = 1) AS tpc,
             count(sc.score) FILTER (WHERE label = 0) AS fpc
      FROM c LEFT JOIN sc ON sc.score >= c.cutoff GROUP BY cutoff)
SELECT cutoff, q AS queue_size, CASE WHEN q > 0 THEN tpc / q ELSE 0.0 END AS precision,
       CASE WHEN P > 0 THEN tpc / P END AS recall, CASE WHEN N > 0 THEN fpc / N END AS fpr,
       coalesce(CASE WHEN P > 0 THEN tpc / P END > 0.95 AND CASE WHEN N > 0 THEN fpc / N END < 0.05, false)
         AS meets_target
FROM s, tot
"""

CLASS_WEIGHTS_SQL = f"""
WITH {engineered_cte()},
c AS (SELECT cheater_flag AS label, count(*) AS n_c FROM eng WHERE cheater_flag IS NOT NULL GROUP BY 1),
t AS (SELECT *, sum(n_c) OVER () AS n, CAST(ceil(0.2 * sum(n_c) OVER ()) AS BIGINT) AS test FROM c),
b AS (SELECT *, (n_c * test) // n AS base, n_c * test - ((n_c * test) // n) * n AS rem FROM t),
q AS (SELECT *, test - sum(base) OVER () AS leftover,
             row_number() OVER (ORDER BY rem DESC, label) AS r FROM b),
k AS (SELECT label, n_c - (base + CASE WHEN r <= leftover THEN 1 ELSE 0 END) AS n_train FROM q),
g AS (SELECT l.label, coalesce(k.n_train, 0) AS n_train FROM (VALUES (0), (1)) l(label) LEFT JOIN k USING (label)),
tot AS (SELECT sum(n_train) AS n, sum(n_train) FILTER (WHERE label = 0) AS n0,
               sum(n_train) FILTER (WHERE label = 1) AS n1 FROM g)
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.n_train AS BIGINT) AS n_train,
       CASE WHEN g.n_train > 0 THEN tot.n / (2.0 * g.n_train) END AS balanced,
       CASE WHEN g.label = 0 THEN 1.0 WHEN tot.n1 > 0 THEN tot.n0 / tot.n1 END AS pos_ratio
FROM g, tot
"""

ROLLING_RULE_ALERTS_SQL = f"""
WITH {rolling_cte()}
SELECT player_id, match_id, match_date, window_matches, mean_accuracy, mean_headshot_rate, mean_reaction_time_ms
FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id DESC) AS rn FROM rolling WHERE flagged) WHERE rn = 1
"""

APPEAL_EVIDENCE_SQL = f"""
WITH {engineered_cte()}, {rolling_cte()},
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id DESC)
             - row_number() OVER (PARTITION BY player_id, flagged ORDER BY match_date, match_id DESC) AS island FROM rolling),
s AS (SELECT player_id, island, count(*) AS n, min(match_date) AS lo, max(match_date) AS hi FROM r WHERE flagged GROUP BY player_id, island),
p AS (SELECT player_id, CAST(sum(n) AS BIGINT) AS flagged_matches, min(lo) AS first_flag_date, max(hi) AS last_flag_date, max(n) AS longest_streak
      FROM s GROUP BY player_id)
SELECT p.*, accuracy_z_score, headshot_z_score, reaction_z_score, suspicion_score,
       CASE greatest(accuracy_z_score, headshot_z_score, reaction_z_score) WHEN accuracy_z_score THEN 'accuracy'
            WHEN headshot_z_score THEN 'headshot_rate' WHEN reaction_z_score THEN 'reaction_time' END AS top_signal
FROM p LEFT JOIN eng USING (player_id)
"""

_SHIFT_STATISTICS = ["kills", "deaths", "assists", "accuracy", "headshot_rate", "avg_reaction_time_ms", "shots_fired", "damage_dealt",
                     "movement_speed_avg", "play_duration_seconds"]

MATCH_STAT_SHIFT_SQL = """
WITH m AS (SELECT DISTINCT ON (match_id) *, CAST(date_trunc('week', match_date) AS DATE) AS week FROM match_events WHERE match_date IS NOT NULL),
w AS (SELECT week, lag(week) OVER (ORDER BY week) AS previous FROM (SELECT DISTINCT week FROM m)),
v AS (""" + " UNION ALL ".join(f"SELECT week, '{c}' AS statistic, CAST({c} AS DOUBLE) AS x FROM m" for c in _SHIFT_STATISTICS) + """),
b AS (SELECT w.week, v.statistic, v.x, v.week = w.week AS own FROM w JOIN v ON v.week = w.week OR v.week = w.previous WHERE w.previous IS NOT NULL),
c AS (SELECT week, statistic, x, count(x) FILTER (own) OVER g AS n, count(x) FILTER (NOT own) OVER g AS previous_n,
             count(x) FILTER (own) OVER u AS a, count(x) FILTER (NOT own) OVER u AS b
      FROM b WINDOW g AS (PARTITION BY week, statistic), u AS (PARTITION BY week, statistic ORDER BY x NULLS LAST))
SELECT week AS week_start, statistic, n, previous_n, max(CASE WHEN n > 0 AND previous_n > 0 AND x IS NOT NULL THEN abs(a / n - b / previous_n) END) AS shift
FROM c GROUP BY week, statistic, n, previous_n
"""
