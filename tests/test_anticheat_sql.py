"""Anti-cheat jobs agree with their reference SQL on a clean and a messy data folder."""

import pytest

from gamepulse.plans import anticheat as J
from gamepulse.plans import anticheat_sql as S
from gamepulse.plans import models as MJ
from tests.conftest import data_dir
from tests.oracle import compare

CASES = [
    (J.player_features_all, S.PLAYER_FEATURES_ALL_SQL),
    (J.last_n_matches, S.LAST_N_MATCHES_SQL),
    (J.player_features_last10, S.PLAYER_FEATURES_LAST10_SQL),
    (J.engineered_features, S.PLAYER_FEATURE_BUILD_SQL),
    (J.top_by_accuracy, S.TOP_BY_ACCURACY_SQL),
    (J.top_by_suspicion, S.TOP_BY_SUSPICION_SQL),
    (J.rule_flags, S.RULE_FLAGS_SQL),
    (J.rolling_rule_flags, S.ROLLING_RULE_FLAGS_SQL),
    (J.legit_bounds, S.LEGIT_BOUNDS_SQL),
    (J.suspicion_trend, S.SUSPICION_TREND_SQL),
    (J.score_drift, S.SCORE_DRIFT_SQL),
    (J.score_drift_alerts, S.SCORE_DRIFT_ALERTS_SQL),
    (J.training_window_features, S.TRAINING_WINDOW_FEATURES_SQL),
    (J.class_balance, S.CLASS_BALANCE_SQL),
    (J.feature_describe, S.FEATURE_DESCRIBE_SQL),
    (J.feature_box_stats, S.FEATURE_BOX_STATS_SQL),
    (J.feature_correlation_matrix, S.FEATURE_CORRELATION_MATRIX_SQL),
    (J.consistency_label_crosstab, S.CONSISTENCY_LABEL_CROSSTAB_SQL),
    (J.feature_density_by_class, S.FEATURE_DENSITY_BY_CLASS_SQL),
    (J.rule_confusion_matrix, S.RULE_CONFUSION_MATRIX_SQL),
    (J.rule_classification_report, S.RULE_CLASSIFICATION_REPORT_SQL),
    (J.rule_positive_metrics, S.RULE_POSITIVE_METRICS_SQL),
    (J.suspicion_roc_curve, S.SUSPICION_ROC_CURVE_SQL),
    (J.suspicion_roc_auc, S.SUSPICION_ROC_AUC_SQL),
    (J.suspicion_pr_curve, S.SUSPICION_PR_CURVE_SQL),
    (J.suspicion_average_precision, S.SUSPICION_AVERAGE_PRECISION_SQL),
    (J.suspicion_threshold_sweep, S.SUSPICION_THRESHOLD_SWEEP_SQL),
    (MJ.class_weights, S.CLASS_WEIGHTS_SQL),
    (J.match_stat_shift, S.MATCH_STAT_SHIFT_SQL),
    (J.appeal_evidence, S.APPEAL_EVIDENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    compare(job(spark, root), sql, root)


def test_drift_alert_marks_large_changes(spark):
    root = data_dir("sf0.001")
    rows = J.score_drift(spark, root, tolerance=0.0).orderBy("week_start").collect()
    for r in rows:
        assert r["drift_alert"] == (r["change"] is not None and abs(r["change"]) > 0.0)
