"""Evaluation jobs compared with their SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from claimsight.plans import evaluation as P
from claimsight.plans import quality as Q
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.binary_metrics_by_model, P.BINARY_METRICS_BY_MODEL_SQL),
    (P.roc_auc_by_model, P.ROC_AUC_BY_MODEL_SQL),
    (P.confusion_matrix_by_model, P.CONFUSION_MATRIX_BY_MODEL_SQL),
    (P.classification_report_by_model, P.CLASSIFICATION_REPORT_BY_MODEL_SQL),
    (P.champion_selection, P.CHAMPION_SELECTION_SQL),
    (P.reduced_model_comparison, P.REDUCED_MODEL_COMPARISON_SQL),
    (P.fairness_audit, P.FAIRNESS_AUDIT_SQL),
    (Q.claims_validation_report, Q.CLAIMS_VALIDATION_REPORT_SQL),
    (Q.claims_transformed_load, Q.CLAIMS_TRANSFORMED_LOAD_SQL),
    (Q.claims_extract_ingest, Q.CLAIMS_EXTRACT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_gate(spark, data_root, scale):
    import math
    tables = f"{data_root}/{scale}"
    rows = P.staged_release_gate(spark, tables).collect()
    n = duck(tables, "SELECT count(*) FROM model_scores WHERE model = 'forest'")[0][0]
    sizes = {"5%": 0.05, "25%": 0.25, "50%": 0.5, "100%": 1.0}
    for r in rows:
        assert r["sample_size"] == max(1, math.floor(n * sizes[r["stage"]]))
        assert r["status"] == ("ROLLBACK" if r["accuracy"] < 0.70 else "OK")
    assert [r["stage"] for r in rows] == list(sizes)[:len(rows)]
    if rows[-1]["stage"] == "100%":
        full = duck(tables, """SELECT avg((actual = prediction)::INT),
                                      count(*) FILTER (WHERE actual = 1 AND prediction = 1),
                                      count(*) FILTER (WHERE actual = 0 AND prediction = 1),
                                      count(*) FILTER (WHERE actual = 1 AND prediction = 0)
                               FROM model_scores WHERE model = 'forest'""")[0]
        acc, tp, fp, fn = full
        assert abs(rows[-1]["accuracy"] - acc) < 1e-12
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
        assert abs(rows[-1]["f1"] - f1) < 1e-12
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = P.staged_release_gate(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == rows
