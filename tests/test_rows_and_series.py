"""Row derivations, time series and profiling against DuckDB statements."""

from __future__ import annotations

import pytest

from salesmetrics.operators import audit, features, projections
from salesmetrics.plans import jobs
from tests.oracle import assert_same
UNORDERED = [
    ("audit_sales_rules", jobs.audit_sales_rules, audit.AUDIT_SALES_RULES_SQL),
    ("derive_pricing", jobs.derive_pricing, projections.DERIVE_PRICING_SQL),
    ("derive_calendar", jobs.derive_calendar, projections.DERIVE_CALENDAR_SQL),
    ("seasonal_quantity", jobs.seasonal_quantity, projections.SEASONAL_QUANTITY_SQL),
    ("parse_dates", jobs.parse_dates, projections.PARSE_DATES_SQL),
    ("complete_cases", jobs.complete_cases, projections.COMPLETE_CASES_SQL),
    ("enrich_lookup", jobs.enrich_lookup, projections.ENRICH_LOOKUP_SQL),
    (
        "notebook_feature_matrix",
        jobs.notebook_feature_matrix,
        features.notebook_feature_matrix_sql(projections.COMPLETE_CASES_SQL),
    ),
    (
        "label_encode",
        jobs.label_encode,
        features.label_encode_sql(projections.COMPLETE_CASES_SQL),
    ),
    (
        "one_hot_encode",
        jobs.one_hot_encode,
        features.one_hot_encode_sql(projections.COMPLETE_CASES_SQL),
    ),
    (
        "date_features",
        jobs.date_features,
        features.DATE_FEATURES_SQL_TEMPLATE.format(complete=projections.COMPLETE_CASES_SQL),
    ),
]


@pytest.mark.parametrize("name,job,sql", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_row_results_match_duckdb(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered=False)
