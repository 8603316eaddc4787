"""Claims jobs compared with their SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from claimsight.plans import claims as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.claims_region_totals, P.CLAIMS_REGION_TOTALS_SQL),
    (P.claims_type_share, P.CLAIMS_TYPE_SHARE_SQL),
    (P.claims_amount_category_counts, P.CLAIMS_AMOUNT_CATEGORY_COUNTS_SQL),
    (P.claims_monthly_counts, P.CLAIMS_MONTHLY_COUNTS_SQL),
    (P.claims_preview, P.CLAIMS_PREVIEW_SQL),
    (P.claims_dashboard_kpis, P.CLAIMS_DASHBOARD_KPIS_SQL),
    (P.claims_region_type_rollup, P.CLAIMS_REGION_TYPE_ROLLUP_SQL),
    (P.customer_claim_history, P.CUSTOMER_CLAIM_HISTORY_SQL),
    (P.claim_risk_scores, P.CLAIM_RISK_SCORES_SQL),
    (P.customer_claim_summary, P.CUSTOMER_CLAIM_SUMMARY_SQL),
    (P.claims_duplicate_keys, P.CLAIMS_DUPLICATE_KEYS_SQL),
    (P.claims_state_by_day, P.CLAIMS_STATE_BY_DAY_SQL),
    (P.approx_distinct_customers_by_region, P.APPROX_DISTINCT_CUSTOMERS_BY_REGION_SQL),
    (P.stale_claim_versions, P.STALE_CLAIM_VERSIONS_SQL),
    (P.claims_extract_freshness, P.CLAIMS_EXTRACT_FRESHNESS_SQL),
    (P.claims_status_transitions, P.CLAIMS_STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))
