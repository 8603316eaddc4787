"""Jobs preparing the labelled fraud table for training, and stand-in generators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import fraud
from claimsight.operators import generate as gen
from claimsight.sources.tables import load


def _fraud(spark, tables_dir):
    return load(spark, tables_dir, "fraud_training")


def fraud_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, NULL cells, positives, label rate, binary-label check."""
    return fraud.profile(_fraud(spark, tables_dir))


FRAUD_TABLE_PROFILE_SQL = """
SELECT count(*) AS row_count, 14 AS column_count,
  (count(*) FILTER (WHERE claim_id IS NULL) + count(*) FILTER (WHERE age IS NULL)
   + count(*) FILTER (WHERE months_as_customer IS NULL)
   + count(*) FILTER (WHERE policy_annual_premium IS NULL OR isnan(policy_annual_premium))
   + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE insurance_type IS NULL)
   + count(*) FILTER (WHERE num_previous_claims IS NULL)
   + count(*) FILTER (WHERE police_report_filed IS NULL) + count(*) FILTER (WHERE witnesses IS NULL)
   + count(*) FILTER (WHERE injury_claim IS NULL OR isnan(injury_claim))
   + count(*) FILTER (WHERE vehicle_claim IS NULL OR isnan(vehicle_claim))
   + count(*) FILTER (WHERE total_claim_amount IS NULL OR isnan(total_claim_amount))
   + count(*) FILTER (WHERE claim_amount IS NULL OR isnan(claim_amount))
   + count(*) FILTER (WHERE fraud_reported IS NULL)) AS null_cells,
  count(*) FILTER (WHERE fraud_reported = 1) AS positives,
  coalesce(count(*) FILTER (WHERE fraud_reported = 1) / nullif(count(*), 0), 0) AS label_rate,
  count(*) FILTER (WHERE fraud_reported NOT IN (0, 1)) = 0 AS label_is_binary
FROM fraud_training"""


def fraud_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve standardized model features per case plus the label."""
    return fraud.feature_matrix(_fraud(spark, tables_dir))


def _std(c: str) -> str:
    return (f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}")


FRAUD_FEATURE_MATRIX_SQL = f"""
WITH t AS (SELECT DISTINCT insurance_type FROM fraud_training WHERE insurance_type IS NOT NULL),
tc AS (SELECT insurance_type, row_number() OVER (ORDER BY insurance_type COLLATE C) - 1 AS code FROM t),
r AS (SELECT DISTINCT region FROM fraud_training WHERE region IS NOT NULL),
rc AS (SELECT region, row_number() OVER (ORDER BY region COLLATE C) - 1 AS code FROM r),
x AS (SELECT f.*, tc.code AS insurance_type_encoded, rc.code AS region_encoded
      FROM fraud_training f LEFT JOIN tc USING (insurance_type) LEFT JOIN rc USING (region))
SELECT claim_id, {", ".join(_std(c) for c in fraud.FEATURES)}, fraud_reported FROM x"""


def fraud_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified 80/20 assignment with exact class counts, seed 42."""
    return fraud.stratified_split(_fraud(spark, tables_dir).select("claim_id", "fraud_reported"),
                                  seed=42).select("claim_id", "fraud_reported", "split")


def fraud_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced and boosting weights per class."""
    return fraud.class_weights(_fraud(spark, tables_dir))


FRAUD_CLASS_WEIGHTS_SQL = """
SELECT fraud_reported, count(*) AS rows,
       sum(count(*)) OVER () / (2.0 * count(*)) AS balanced_weight,
       CASE WHEN fraud_reported = 1 THEN 0.85 / 0.15 ELSE 1.0 END AS boosted_weight
FROM fraud_training GROUP BY 1"""


def _risk_labels(spark, tables_dir, exact):
    cases = _fraud(spark, tables_dir).select(
        "claim_id", fraud.risk_score().alias("risk"))
    return fraud.label_by_threshold(cases, "risk", 0.85, exact=exact)


def fraud_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score and label: 1 at or above the exact 85th percentile."""
    return _risk_labels(spark, tables_dir, True)


FRAUD_RISK_LABELS_SQL = """
WITH r AS (SELECT claim_id, 0.2 * num_previous_claims + 0.3 * (1 - police_report_filed)
                            + 0.5 * total_claim_amount / 100000.0 AS risk FROM fraud_training),
t AS (SELECT quantile_cont(risk, 0.85) AS threshold FROM r)
SELECT claim_id, risk, CASE WHEN risk >= threshold THEN 1 WHEN risk IS NOT NULL THEN 0 END
       AS risk_label
FROM r, t"""


def fraud_risk_labels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk labels from an approximate 85th percentile (mergeable sketch)."""
    return _risk_labels(spark, tables_dir, False)


def fraud_dataset_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in labelled fraud table with as many rows as the fraud table."""
    n = _fraud(spark, tables_dir).count()
    return gen.generate_fraud_dataset(spark, n, seed=42)


def claims_dataset_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in raw claims table with as many rows as the extract table."""
    n = load(spark, tables_dir, "claim_extracts").count()
    return gen.generate_claims(spark, n, seed=42)

