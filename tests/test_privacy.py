"""Privacy jobs: hashes against hashlib-equivalent SQL, noise against its
distribution, and no identifier in the written extract."""

from __future__ import annotations

import glob
import statistics

import pytest

from claimsight.plans import privacy as P
from tests.conftest import assert_same_rows, duck

# A salt made up for the tests.
SALT = "test-salt-7f3a"


def test_pseudonyms_match_sql(spark, data_root):
    tables = f"{data_root}/odd"
    got = P.policyholder_pseudonyms(spark, tables, salt=SALT).collect()
    want = duck(tables, f"""SELECT customer_id, gender, birth_date, region, created_at,
                                   CASE WHEN ip_address IS NOT NULL
                                        THEN sha256(ip_address || '{SALT}') END
                            FROM policyholders""")
    assert_same_rows(got, want)


def test_anonymized_claims(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    out = str(tmp_path / "anon")
    got = P.anonymized_claims(spark, tables, salt=SALT, out_path=out).collect()
    want = {r[0]: r for r in duck(tables, f"""
        WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
                     PARTITION BY claim_id ORDER BY updated_at DESC, extract_date DESC) rn
                   FROM claim_extracts WHERE claim_id IS NOT NULL) WHERE rn = 1)
        SELECT c.claim_id, c.claim_amount, c.insurance_type, c.region,
               CASE WHEN p.ip_address IS NOT NULL THEN sha256(p.ip_address || '{SALT}') END
        FROM c LEFT JOIN policyholders p USING (customer_id)""")}
    assert len(got) == len(want)
    noise = []
    for r in got:
        w = want[r["claim_id"]]
        assert r["ip_address_hash"] == w[4]
        assert (r["insurance_type"], r["region"]) == (w[2], w[3])
        if w[1] is not None and w[1] == w[1]:
            noise.append(r["claim_amount_noised"] - w[1])
        else:
            assert r["claim_amount_noised"] is None
    assert len(noise) >= 10000
    assert abs(statistics.fmean(abs(x) for x in noise) - 1.0) <= 0.05
    assert abs(statistics.fmean(noise)) <= 0.05
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(out + "/*.csv"))
    assert text.startswith("claim_id,") or "claim_id,claim_amount_noised" in text
    names = duck(tables, "SELECT full_name, email, ip_address FROM policyholders LIMIT 50")
    for name, email, ip in names:
        for v in (name, email, ip):
            if v and len(v) > 6:
                assert v not in text


def test_salt_is_required(spark, data_root):
    with pytest.raises(ValueError, match="salt"):
        P.policyholder_pseudonyms(spark, f"{data_root}/odd")


def test_anonymize_personal_rows(spark):
    import hashlib

    from claimsight.operators.privacy import anonymize
    # Made-up personal data for the test; two rows are identical on purpose.
    rows = [("Ana Test", "ana@example.test", "192.0.2.1", 1200.0, "Auto", "North", 0),
            ("Bo Test", "bo@example.test", "192.0.2.2", 560.5, "Home", "South", 1),
            ("Bo Test", "bo@example.test", "192.0.2.2", 560.5, "Home", "South", 1),
            ("Cy Test", None, None, 99.0, "Life", "East", 0)]
    df = spark.createDataFrame(rows, "customer_name string, email string, ip_address string, "
                                     "claim_amount double, insurance_type string, region string, "
                                     "fraud_reported int")
    out = anonymize(df, SALT, epsilon=1.0).collect()
    assert [c for c in out[0].asDict()] == ["claim_amount", "insurance_type", "region",
                                             "fraud_reported", "ip_address_hash"]
    hashes = {r["ip_address_hash"] for r in out}
    assert hashlib.sha256(("192.0.2.1" + SALT).encode()).hexdigest() in hashes
    assert None in hashes
    twins = [r["claim_amount"] for r in out if r["insurance_type"] == "Home"]
    assert twins[0] != twins[1]
