"""Request-log monitors compared with their SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from claimsight.functions.ranking import distribution_distance
from claimsight.plans import monitoring as B
from tests.conftest import duck


def test_approx_latency_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["model_type"]: r for r in B.approx_latency_quantiles(spark, tables).collect()}
    values = duck(tables, """SELECT model_type, list(latency_s * 1000 ORDER BY latency_s)
                             FROM (SELECT DISTINCT * FROM request_log) WHERE status = 'success'
                             GROUP BY 1""")
    for model, sorted_ms in values:
        n = len(sorted_ms)
        assert got[model]["requests"] == n
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            v = got[model][name]
            assert v in sorted_ms
            ranks = [i + 1 for i, x in enumerate(sorted_ms) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_drift_with_ties_and_an_empty_side(spark):
    rows = [("a", 1.0, False), ("a", 1.0, False), ("a", 2.0, False), ("a", float("nan"), False), ("a", 1.0, True),
            ("a", 3.0, True), ("a", None, True), ("b", 5.0, True), ("c", -0.0, True), ("c", 0.0, False)]
    frame = spark.createDataFrame(rows, "name string, x double, live boolean")
    got = {r["name"]: tuple(r)[1:] for r in distribution_distance(frame, "name", "x", "live").collect()}
    assert got["a"] == (3, 2, 4 / 3, 2.0, 0.5)
    assert got["b"] == (0, 1, None, 5.0, None)
    assert got["c"] == (1, 1, 0.0, 0.0, 0.0)
