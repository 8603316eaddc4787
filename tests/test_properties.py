"""Results do not depend on partitioning."""

from __future__ import annotations

import pytest

from claimsight.operators import claims as ops
from claimsight.sources.tables import load
from tests.conftest import assert_same_rows

JOBS = [
    lambda raw: ops.current_state(raw),
    lambda raw: ops.claim_risk_scores(ops.current_state(raw)),
    lambda raw: ops.customer_claim_history(ops.current_state(raw)),
    lambda raw: ops.state_by_day(raw),
]


@pytest.mark.parametrize("job", JOBS, ids=["current_state", "risk", "history", "state_by_day"])
def test_partitioning_does_not_change_results(spark, data_root, job):
    raw = load(spark, f"{data_root}/odd", "claim_extracts")
    want = job(raw).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = job(raw.repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(got, want)


def test_model_store_follows_the_training_rows(spark, data_root):
    from claimsight.session import content_key
    rows = spark.read.parquet(f"{data_root}/sf0.001/fraud_training.parquet")
    assert content_key(rows) == content_key(rows.repartition(7))
    assert content_key(rows) != content_key(rows.withColumn("age", rows["age"] + 1))


def test_last_extract_without_claims_still_counts(spark):
    from claimsight.operators.claims import state_by_day
    from claimsight.sources.tables import CLAIM_EXTRACTS
    # Extract rows made up for the test; the last day delivers only a row without a claim id.
    import datetime as dt
    days = [dt.date(2024, 7, 1), dt.date(2024, 7, 3)]
    rows = [{"claim_id": id, "status": "Pending", "extract_date": day, "updated_at": dt.datetime(2024, 7, 1)}
            for id, day in ((1, days[0]), (None, days[1]))]
    raw = spark.createDataFrame([[r.get(f.name) for f in CLAIM_EXTRACTS.fields] for r in rows], CLAIM_EXTRACTS)
    assert sorted((r.as_of, r.claims) for r in state_by_day(raw).collect()) == [(day, 1) for day in days]
