"""Jobs over scored cases: per-model metrics, reports, champion, gates, fairness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import evaluation as ev
from claimsight.sources.tables import load

CANDIDATES = ["forest", "boosted", "svm"]

# Confusion counts per model, shared by the SQL statements below.
_COUNTS = """
counts AS (
  SELECT model,
         count(*) FILTER (WHERE actual = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND prediction = 0) AS tn,
         count(*) AS rows
  FROM model_scores GROUP BY model),
m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
            coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
            coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy,
            coalesce(tn / nullif(tn + fn, 0), 0) AS precision0,
            coalesce(tn / nullif(tn + fp, 0), 0) AS recall0
  FROM counts),
mf AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
            coalesce(2 * precision0 * recall0 / nullif(precision0 + recall0, 0), 0) AS f1_0
  FROM m)"""


def _scores(spark, tables_dir):
    return load(spark, tables_dir, "model_scores")


def binary_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and fraud-class precision, recall, F1 per model (4 places)."""
    return ev.binary_metrics(_scores(spark, tables_dir), ["model"], digits=4)


BINARY_METRICS_BY_MODEL_SQL = f"""
WITH {_COUNTS}
SELECT model, rows, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
       round(recall, 4) AS recall, round(f1, 4) AS f1 FROM mf"""


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of fraud_probability against actual per model."""
    return ev.roc_auc(_scores(spark, tables_dir), ["model"])


ROC_AUC_BY_MODEL_SQL = """
WITH s AS (SELECT model, fraud_probability AS p, count(*) FILTER (WHERE actual = 1) AS pos,
                  count(*) FILTER (WHERE actual = 0) AS neg
           FROM model_scores GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY p
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT model, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r GROUP BY model"""


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (actual, predicted) for each model, empty cells kept."""
    return ev.confusion_matrix(_scores(spark, tables_dir), ["model"])


CONFUSION_MATRIX_BY_MODEL_SQL = """
WITH models AS (SELECT DISTINCT model FROM model_scores),
cells AS (SELECT model, a AS actual, p AS predicted
          FROM models, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT c.model, c.actual, c.predicted,
       count(s.model) AS rows
FROM cells c LEFT JOIN model_scores s
  ON s.model = c.model AND s.actual = c.actual AND s.prediction = c.predicted
GROUP BY 1, 2, 3"""


def classification_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model."""
    return ev.classification_report(_scores(spark, tables_dir), ["model"])


CLASSIFICATION_REPORT_BY_MODEL_SQL = f"""
WITH {_COUNTS}
SELECT model, '0' AS entry, precision0 AS precision, recall0 AS recall, f1_0 AS f1,
       tn + fp AS support FROM mf
UNION ALL SELECT model, '1', precision, recall, f1, tp + fn FROM mf
UNION ALL SELECT model, 'accuracy', NULL, NULL, accuracy, rows FROM mf
UNION ALL SELECT model, 'macro avg', (precision0 + precision) / 2, (recall0 + recall) / 2,
                 (f1_0 + f1) / 2, rows FROM mf
UNION ALL SELECT model, 'weighted avg',
                 ((tn + fp) * precision0 + (tp + fn) * precision) / rows,
                 ((tn + fp) * recall0 + (tp + fn) * recall) / rows,
                 ((tn + fp) * f1_0 + (tp + fn) * f1) / rows, rows FROM mf"""


def champion_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of forest, boosted and svm by F1, promoted only at accuracy >= 0.75."""
    return ev.select_champion(_scores(spark, tables_dir), CANDIDATES, 0.75)


CHAMPION_SELECTION_SQL = f"""
WITH {_COUNTS},
ranked AS (SELECT model AS best_model, f1, accuracy,
                  row_number() OVER (ORDER BY f1 DESC,
                      CASE model WHEN 'forest' THEN 0 WHEN 'boosted' THEN 1 ELSE 2 END) AS rn
           FROM mf WHERE model IN ('forest', 'boosted', 'svm'))
SELECT r.best_model, r.f1, r.accuracy, r.accuracy >= 0.75 AS promoted
FROM (SELECT 1 AS one) o LEFT JOIN ranked r ON r.rn = 1"""


def staged_release_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged accuracy gate on random samples of the forest's scored rows."""
    scores = _scores(spark, tables_dir).where(F.col("model") == "forest")
    return ev.staged_gate(scores, key="claim_id")


def reduced_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full forest against its reduced variant on the cases both scored."""
    return ev.compare_variants(_scores(spark, tables_dir), "forest", "forest_reduced")


REDUCED_MODEL_COMPARISON_SQL = """
WITH b AS (SELECT claim_id, actual, prediction FROM model_scores WHERE model = 'forest'),
o AS (SELECT claim_id, actual, prediction FROM model_scores WHERE model = 'forest_reduced'),
j AS (SELECT b.actual AS ba, b.prediction AS bp, o.actual AS oa, o.prediction AS op
      FROM b JOIN o USING (claim_id)),
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE ba = 1 AND bp = 1) AS btp, count(*) FILTER (WHERE ba = 0 AND bp = 1) AS bfp,
        count(*) FILTER (WHERE ba = 1 AND bp = 0) AS bfn, count(*) FILTER (WHERE ba = bp) AS bok,
        count(*) FILTER (WHERE oa = 1 AND op = 1) AS otp, count(*) FILTER (WHERE oa = 0 AND op = 1) AS ofp,
        count(*) FILTER (WHERE oa = 1 AND op = 0) AS ofn, count(*) FILTER (WHERE oa = op) AS ook
      FROM j),
m AS (SELECT n, coalesce(bok / nullif(n, 0), 0) AS ba,
        coalesce(2 * btp / nullif(2 * btp + bfp + bfn, 0), 0) AS bf,
        coalesce(ook / nullif(n, 0), 0) AS oa,
        coalesce(2 * otp / nullif(2 * otp + ofp + ofn, 0), 0) AS of FROM c)
SELECT n AS cases, round(ba, 4) AS base_accuracy, round(bf, 4) AS base_f1,
       round(oa, 4) AS other_accuracy, round(of, 4) AS other_f1,
       round(oa - ba, 4) AS accuracy_delta, round(of - bf, 4) AS f1_delta FROM m"""


def fairness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted fraud rate per region for the forest model."""
    scores = _scores(spark, tables_dir).where(F.col("model") == "forest").select(
        "claim_id", "actual", "prediction")
    regions = load(spark, tables_dir, "fraud_training").select("claim_id", "region")
    return ev.fairness_audit(scores.join(regions, "claim_id"), "region")


FAIRNESS_AUDIT_SQL = """
WITH a AS (SELECT f.region, s.actual, s.prediction FROM model_scores s
           JOIN fraud_training f USING (claim_id) WHERE s.model = 'forest'),
r AS (SELECT region, count(*) AS cases, avg(actual) AS actual_rate,
             avg(prediction) AS predicted_rate FROM a GROUP BY region)
SELECT region, cases, actual_rate, predicted_rate, abs(actual_rate - predicted_rate) AS disparity,
       printf('%.2f%%', round(actual_rate * 100, 2)) AS actual_pct,
       printf('%.2f%%', round(predicted_rate * 100, 2)) AS predicted_pct,
       printf('%.2f%%', round(abs(actual_rate - predicted_rate) * 100, 2)) AS disparity_pct,
       abs(actual_rate - predicted_rate) > 0.05 AS review
FROM r"""
