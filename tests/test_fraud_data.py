"""Fraud-table preparation against SQL and against the promises of splits,
approximate labels and generated tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimsight.operators.generate import generate_fraud_features
from claimsight.plans import fraud_data as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.fraud_table_profile, P.FRAUD_TABLE_PROFILE_SQL),
    (P.fraud_feature_matrix, P.FRAUD_FEATURE_MATRIX_SQL),
    (P.fraud_class_weights, P.FRAUD_CLASS_WEIGHTS_SQL),
    (P.fraud_risk_labels, P.FRAUD_RISK_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_counts_and_stability(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = P.fraud_train_test_split(spark, tables).collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for label in {r["fraud_reported"] for r in rows}:
        n_c = sum(1 for r in rows if r["fraud_reported"] == label)
        t_c = sum(1 for r in test if r["fraud_reported"] == label)
        assert abs(t_c - 0.2 * n_c) < 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["claim_id"]: r["split"] for r in P.fraud_train_test_split(spark, tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {r["claim_id"]: r["split"] for r in rows}


def test_approx_labels_within_band(spark, data_root):
    tables = f"{data_root}/sf0.1"
    approx = {r["claim_id"]: r["risk_label"] for r in P.fraud_risk_labels_approx(spark, tables).collect()}
    exact = duck(tables, P.FRAUD_RISK_LABELS_SQL)
    n = len(exact)
    risks = sorted(r[1] for r in exact)
    lo = risks[max(0, math.floor(0.85 * n - 0.001 * n) - 1)]
    hi = risks[min(n - 1, math.ceil(0.85 * n + 0.001 * n))]
    for cid, risk, label in exact:
        if risk < lo or risk > hi:
            assert approx[cid] == label
    assert abs(sum(approx.values()) / n - 0.15) <= 0.001 + 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_generated_fraud_table(spark, data_root, scale):
    rows = P.fraud_dataset_generation(spark, f"{data_root}/{scale}").collect()
    n = len(rows)
    assert n == duck(f"{data_root}/{scale}", "SELECT count(*) FROM fraud_training")[0][0]
    assert sorted(r["claim_id"] for r in rows) == list(range(1000, 1000 + n))

    def within(mean, sd, values):
        return abs(sum(values) / n - mean) <= 3 * sd / math.sqrt(n)

    def rate(p, values):
        return within(p, math.sqrt(p * (1 - p)), values)

    def clipped(mean, sd, column):  # a normal draw with negative values set to 0
        z = mean / sd
        below, density = 0.5 * math.erfc(z / math.sqrt(2)), math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        first = mean * (1 - below) + sd * density
        second = (mean ** 2 + sd ** 2) * (1 - below) + mean * sd * density
        return within(first, math.sqrt(second - first ** 2), [r[column] for r in rows])

    assert rate(0.3, [r["police_report_filed"] for r in rows])
    assert within(0.5, math.sqrt(0.5), [r["num_previous_claims"] for r in rows])
    assert within(39.5, 12, [r["age"] for r in rows])
    assert within(1200, 300, [r["policy_annual_premium"] for r in rows])
    assert within(240, math.sqrt((479 ** 2 - 1) / 12), [r["months_as_customer"] for r in rows])
    assert within(1.5, math.sqrt(15 / 12), [r["witnesses"] for r in rows])
    assert clipped(5000, 10000, "injury_claim") and clipped(15000, 20000, "vehicle_claim")
    for column, kinds in (("region", 5), ("insurance_type", 4)):
        values = [r[column] for r in rows]
        assert len(set(values)) == kinds and all(rate(1 / kinds, [v == kind for v in values]) for kind in set(values))
    assert abs(sum(r["fraud_reported"] for r in rows) / n - 0.15) <= 0.001 + 1 / n
    assert all(r["total_claim_amount"] == r["claim_amount"] for r in rows)


def test_generated_claims_table(spark, data_root):
    rows = P.claims_dataset_generation(spark, f"{data_root}/sf0.1").collect()
    n = len(rows)
    bands = [sum(1 for r in rows if lo <= r["claim_amount"] < hi)
             for lo, hi in ((100, 5000), (5000, 25000), (25000, 100001))]
    for count, p in zip(bands, (0.8, 0.15, 0.05)):
        assert abs(count / n - p) <= 3 * math.sqrt(p * (1 - p) / n)
    for col, k in (("insurance_type", 5), ("region", 6), ("status", 5)):
        values = {}
        for r in rows:
            values[r[col]] = values.get(r[col], 0) + 1
        assert len(values) == k
        for c in values.values():
            assert abs(c / n - 1 / k) <= 3 * math.sqrt((1 / k) * (1 - 1 / k) / n)
    assert sorted(r["claim_id"] for r in rows) == list(range(1, n + 1))


def test_generated_cases_know_nothing_of_their_neighbours(spark):
    rows = generate_fraud_features(spark, 20_000, seed=7).orderBy("claim_id").toPandas()
    for name in ("age", "months_as_customer", "policy_annual_premium", "num_previous_claims", "police_report_filed",
                 "witnesses", "injury_claim", "vehicle_claim", "_noise"):
        values = rows[name].to_numpy(dtype=float)
        for apart in (1, 2, 3):
            assert abs(np.corrcoef(values[apart:], values[:-apart])[0, 1]) < 4 / math.sqrt(len(values))
