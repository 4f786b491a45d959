"""Economy jobs agree with their reference SQL on a clean and a messy data folder."""

import pytest

from gamepulse.plans import economy as J
from tests.conftest import data_dir
from tests.oracle import compare

CASES = [
    (J.daily_active_users, J.DAILY_ACTIVE_USERS_SQL),
    (J.daily_revenue, J.DAILY_REVENUE_SQL),
    (J.daily_arpu_arppu, J.DAILY_ARPU_ARPPU_SQL),
    (J.rolling_dau, J.ROLLING_DAU_SQL),
    (J.threshold_for_dau, J.THRESHOLD_FOR_DAU_SQL),
    (J.retention_cohorts, J.RETENTION_COHORTS_SQL),
    (J.retention_matrix, J.RETENTION_MATRIX_SQL),
    (J.engagement_funnel, J.ENGAGEMENT_FUNNEL_SQL),
    (J.funnel_dropoff, J.FUNNEL_DROPOFF_SQL),
    (J.kpi_summary, J.KPI_SUMMARY_SQL),
    (J.daily_installs, J.DAILY_INSTALLS_SQL),
    (J.session_durations, J.SESSION_DURATIONS_SQL),
    (J.avg_session_duration, J.AVG_SESSION_DURATION_SQL),
    (J.sessions_per_user, J.SESSIONS_PER_USER_SQL),
    (J.daily_sessions, J.DAILY_SESSIONS_SQL),
    (J.item_type_mix, J.ITEM_TYPE_MIX_SQL),
    (J.iap_revenue_summary, J.IAP_REVENUE_SUMMARY_SQL),
    (J.lifetime_payer_conversion, J.LIFETIME_PAYER_CONVERSION_SQL),
    (J.revenue_by_segment, J.REVENUE_BY_SEGMENT_SQL),
    (J.cohort_spend_curve, J.COHORT_SPEND_CURVE_SQL),
    (J.item_performance, J.ITEM_PERFORMANCE_SQL),
    (J.offer_targets, J.OFFER_TARGETS_SQL),
    (J.sessions_per_user_histogram, J.SESSIONS_PER_USER_HISTOGRAM_SQL),
    (J.session_duration_histogram, J.SESSION_DURATION_HISTOGRAM_SQL),
    (J.iap_revenue_histogram, J.IAP_REVENUE_HISTOGRAM_SQL),
    (J.session_duration_kde, J.SESSION_DURATION_KDE_SQL),
    (J.soft_currency_depletion, J.SOFT_CURRENCY_DEPLETION_SQL),
    (J.revenue_concentration, J.REVENUE_CONCENTRATION_SQL),
    (J.session_progression, J.SESSION_PROGRESSION_SQL),
    (J.offer_experiment, J.OFFER_EXPERIMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    compare(job(spark, root), sql, root)
