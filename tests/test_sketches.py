"""Approximate claims figures against their error promises at sf0.1."""

from __future__ import annotations

from claimsight.plans import claims as P
from tests.conftest import duck


def test_amount_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r["insurance_type"]: r for r in P.approx_amount_quantiles_by_type(spark, tables).collect()}
    values = duck(tables, """SELECT insurance_type, list(claim_amount ORDER BY claim_amount)
                             FROM claim_extracts
                             WHERE claim_amount > 0 AND NOT isnan(claim_amount)
                               AND insurance_type IS NOT NULL GROUP BY 1""")
    assert set(got) == {t for t, _ in values}
    for kind, amounts in values:
        n = len(amounts)
        assert got[kind]["claims"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[kind][name]
            ranks = [i + 1 for i, x in enumerate(amounts) if x == v]
            assert ranks, (kind, name, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_distinct_customers_within_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r["region"]: r["customers"] for r in
           P.approx_distinct_customers_by_region(spark, tables).collect()}
    exact = dict(duck(tables, P.APPROX_DISTINCT_CUSTOMERS_BY_REGION_SQL))
    assert got.keys() == exact.keys()
    for region, n in exact.items():
        if n < 100:
            assert got[region] == n
        else:
            assert abs(got[region] - n) <= 0.05 * n
