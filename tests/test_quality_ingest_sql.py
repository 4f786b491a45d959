"""Quality, profiling and ingest jobs agree with their reference SQL."""

import pytest

from gamepulse.plans import ingest as I
from gamepulse.plans import quality as Q
from tests.conftest import data_dir
from tests.oracle import compare

CASES = [
    (Q.key_violation_report, Q.KEY_VIOLATION_REPORT_SQL),
    (Q.orphan_reference_report, Q.ORPHAN_REFERENCE_REPORT_SQL),
    (Q.match_contract_violations, Q.MATCH_CONTRACT_VIOLATIONS_SQL),
    (Q.null_profile, Q.NULL_PROFILE_SQL),
    (Q.table_profile, Q.TABLE_PROFILE_SQL),
    (Q.attribute_value_counts, Q.ATTRIBUTE_VALUE_COUNTS_SQL),
    (I.economy_raw_load, I.ECONOMY_RAW_LOAD_SQL),
    (I.economy_kpi_refresh, I.ECONOMY_KPI_REFRESH_SQL),
    (I.daily_kpi_export, I.DAILY_KPI_EXPORT_SQL),
    (I.match_table_rebuild, I.MATCH_TABLE_REBUILD_SQL),
    (I.match_upload_ingest, I.MATCH_UPLOAD_INGEST_SQL),
    (I.match_events_upsert, I.MATCH_EVENTS_UPSERT_SQL),
    (I.player_features_refresh, I.PLAYER_FEATURES_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    compare(job(spark, root), sql, root)
