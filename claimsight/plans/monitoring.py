"""Batch reports on the scoring service: latencies, predictions, availability and drift of its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.ranking import distribution_distance
from claimsight.operators import monitoring as mon
from claimsight.operators.fraud import FEATURES, encode_categories
from claimsight.operators.sketches import approx_quantiles_by
from claimsight.plans.requests import REQUEST_DECODE_SQL, request_decode
from claimsight.sources.tables import load


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: latency mean and exact percentiles in ms, throughput, speedup."""
    log = mon.distinct_requests(load(spark, tables_dir, "request_log"))
    return mon.latency_summary(log)


LATENCY_SUMMARY_SQL = """
WITH log AS (SELECT DISTINCT * FROM request_log),
p AS (SELECT model_type, count(*) AS requests, avg(latency_s * 1000) AS mean,
             quantile_cont(latency_s * 1000, 0.5) AS p50, quantile_cont(latency_s * 1000, 0.95) AS p95,
             quantile_cont(latency_s * 1000, 0.99) AS p99, sum(latency_s) AS seconds
      FROM log WHERE status = 'success' GROUP BY 1)
SELECT model_type, requests, round(mean, 3) AS mean_ms, round(p50, 3) AS p50_ms,
       round(p95, 3) AS p95_ms, round(p99, 3) AS p99_ms, requests / seconds AS throughput,
       max(mean) FILTER (WHERE model_type = 'fp32') OVER ()
         / greatest(max(mean) FILTER (WHERE model_type = 'int8') OVER (), 0.001) AS speedup
FROM p"""


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate P50/P95/P99 latency per model from mergeable sketches."""
    log = mon.distinct_requests(load(spark, tables_dir, "request_log"))
    ok = log.where(F.col("status") == "success").withColumn("ms", F.col("latency_s") * 1000.0)
    return approx_quantiles_by(ok, "model_type", "ms", "requests",
                               {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})


def prediction_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily predictions and fraud share per model from the de-duplicated log."""
    log = mon.distinct_requests(load(spark, tables_dir, "request_log"))
    return mon.prediction_rate_by_day(log)


PREDICTION_RATE_BY_DAY_SQL = """
SELECT model_type, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS predictions,
       avg(prediction::DOUBLE) AS fraud_rate
FROM (SELECT DISTINCT * FROM request_log)
WHERE status = 'success' AND prediction IS NOT NULL
GROUP BY 1, 2"""


def model_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and model variant: share of time loaded, requests, and requests refused because it was not."""
    return mon.availability(load(spark, tables_dir, "model_status"), load(spark, tables_dir, "request_log"))


MODEL_AVAILABILITY_SQL = """
WITH e AS (SELECT model_type, epoch_us(ts) AS t, arg_max(loaded, event_id) AS loaded FROM model_status GROUP BY 1, 2),
r AS (SELECT model_type, CAST(floor(epoch_us(ts) / 86400e6) AS BIGINT) AS d, count(*) AS requests,
             count(*) FILTER (WHERE error_type = 'model_not_loaded') AS refused
      FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2),
i AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY model_type ORDER BY t), 9000000000000000) AS u FROM e),
s AS (SELECT model_type, CAST(floor(t / 86400e6) AS BIGINT) AS d FROM e UNION ALL SELECT model_type, d FROM r),
days AS (SELECT model_type, unnest(range(min(d), max(d) + 1)) AS d FROM s GROUP BY 1),
f AS (SELECT model_type, min(t) AS t0 FROM e GROUP BY 1),
p AS (SELECT days.model_type, days.d,
             sum(greatest(0, least(i.u, (days.d + 1) * 86400000000) - greatest(i.t, days.d * 86400000000)))
               FILTER (WHERE i.loaded = 1) AS up
      FROM days LEFT JOIN i ON i.model_type = days.model_type GROUP BY 1, 2)
SELECT DATE '1970-01-01' + CAST(p.d AS INTEGER) AS day, p.model_type,
       CASE WHEN t0 < (p.d + 1) * 86400000000
            THEN coalesce(up, 0) / ((p.d + 1) * 86400000000 - greatest(t0, p.d * 86400000000)) END AS loaded_share,
       coalesce(requests, 0) AS requests, coalesce(refused, 0) AS refused
FROM p LEFT JOIN f USING (model_type) LEFT JOIN r ON r.model_type = p.model_type AND r.d = p.d"""


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """How far the features of decoded requests have drifted from those of the training cases.

    One row per model feature, also when neither side has a value of it.
    """
    wide = [F.col(name).cast("double").alias(name) for name in FEATURES]
    long = (encode_categories(training).select(F.lit(False).alias("live"), *wide)
            .unionByName(requests.select(F.lit(True).alias("live"), *wide))
            .unpivot("live", FEATURES, "feature", "value"))
    found = distribution_distance(long, "feature", "value", "live")
    names = training.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n0", F.lit(0)).alias("training_values"), F.coalesce("n1", F.lit(0)).alias("request_values"),
        F.col("mean0").alias("training_mean"), F.col("mean1").alias("request_mean"), F.col("distance").alias("drift"))


def scoring_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of live scoring requests from the training data, to see when the model needs retraining."""
    return feature_drift(load(spark, tables_dir, "fraud_training"), request_decode(spark, tables_dir).where("valid"))


_CODED = ", ".join(f"""CASE WHEN {c} IS NOT NULL THEN (SELECT count(DISTINCT o.{c}) FROM fraud_training o WHERE o.{c} < t.{c}) END
  AS {c}_encoded""" for c in ("insurance_type", "region"))
SCORING_FEATURE_DRIFT_SQL = f"""
WITH decoded AS ({REQUEST_DECODE_SQL}),
a AS (UNPIVOT (SELECT {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)} FROM (SELECT *, {_CODED} FROM fraud_training t))
      ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT {", ".join(FEATURES)} FROM decoded WHERE valid) ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
c AS (SELECT feature, x, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
      FROM (SELECT *, 0 AS side FROM a UNION ALL SELECT *, 1 FROM b) WHERE NOT isnan(x) GROUP BY 1, 2),
r AS (SELECT *, sum(a) OVER w / sum(a) OVER g AS fa, sum(b) OVER w / sum(b) OVER g AS fb
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY x), g AS (PARTITION BY feature))
SELECT feature, CAST(sum(a) AS BIGINT) AS training_values, CAST(sum(b) AS BIGINT) AS request_values,
       sum(a * x) / sum(a) AS training_mean, sum(b * x) / sum(b) AS request_mean, max(abs(fa - fb)) AS drift
FROM r GROUP BY feature"""
