"""Stand-in tables of any size with the project's column recipes.

Rows come from ``spark.range`` and every value is a keyed draw of the row id,
so a generated table is the same for the same size and seed, on any cluster
and after any task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.columns import (
    CLAIM_STATUSES,
    INSURANCE_TYPES,
    keyed_uniform,
    poisson,
    standard_normal,
    uniform_choice,
    uniform_int,
)
from claimsight.operators.fraud import label_by_threshold, risk_score
from claimsight.session import checkpointed

# Regions of the generated claims.
CLAIM_REGIONS = ["Northgate", "Southmere", "Eastvale", "Westbrook", "Lakeshore", "Île Verte"]
# Amount bands of generated claims: (probability, low, high).
AMOUNT_BANDS = [(0.80, 100.0, 5000.0), (0.15, 5000.0, 25000.0), (0.05, 25000.0, 100000.0)]
CLAIM_DAYS_FROM = "2020-01-01"
CLAIM_DAYS = 1827  # 2020-01-01 through 2024-12-31

FRAUD_REGIONS = ["North", "South", "East", "West", "Central"]
FRAUD_TYPES = ["Auto", "Home", "Life", "Health"]


def _rows(spark: SparkSession, n: int, start: int = 1, rows_per_partition: int = 2_000_000):
    parts = max(1, -(-n // rows_per_partition))
    return spark.range(start, start + n, numPartitions=parts).withColumnRenamed("id", "rid")


def generate_claims(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` raw claims: ids 1..n, uniform customers, policies, days and
    categories; amounts drawn from three uniform bands."""
    rid = F.col("rid")
    band_u = keyed_uniform(rid, "band", seed)
    amount_u = keyed_uniform(rid, "amount", seed)
    (p1, lo1, hi1), (p2, lo2, hi2), (_, lo3, hi3) = AMOUNT_BANDS
    amount = (F.when(band_u < p1, F.lit(lo1) + amount_u * (hi1 - lo1))
              .when(band_u < p1 + p2, F.lit(lo2) + amount_u * (hi2 - lo2))
              .otherwise(F.lit(lo3) + amount_u * (hi3 - lo3)))
    day = F.date_add(F.lit(CLAIM_DAYS_FROM).cast("date"),
                     uniform_int(rid, "day", 0, CLAIM_DAYS - 1, seed).cast("int"))
    return _rows(spark, n).select(
        rid.alias("claim_id"),
        uniform_int(rid, "customer", 1000, 9999, seed).alias("customer_id"),
        uniform_int(rid, "policy", 100000, 999999, seed).alias("policy_id"),
        day.alias("claim_date"),
        F.round(amount, 2).alias("claim_amount"),
        uniform_choice(rid, "type", INSURANCE_TYPES, seed).alias("insurance_type"),
        uniform_choice(rid, "region", CLAIM_REGIONS, seed).alias("region"),
        uniform_choice(rid, "status", CLAIM_STATUSES, seed).alias("status"))


def generate_fraud_features(spark: SparkSession, n: int, seed: int = 42,
                            first_id: int = 1000) -> DataFrame:
    """``n`` unlabelled fraud cases with the fraud table's column recipes.

    Every value is an independent draw, so the cases know nothing of each other."""
    rid = F.col("rid")

    def normal(tag, mean, sd):
        return F.lit(mean) + F.lit(sd) * standard_normal(rid, tag, seed)

    injury = F.round(F.greatest(F.lit(0.0), normal("injury", 5000.0, 10000.0)), 2)
    vehicle = F.round(F.greatest(F.lit(0.0), normal("vehicle", 15000.0, 20000.0)), 2)
    base = _rows(spark, n, first_id).select(
        rid.alias("claim_id"),
        normal("age", 40.0, 12.0).cast("int").alias("age"),
        uniform_int(rid, "months", 1, 479, seed).cast("int").alias("months_as_customer"),
        F.round(normal("premium", 1200.0, 300.0), 2).alias("policy_annual_premium"),
        uniform_choice(rid, "region", FRAUD_REGIONS, seed).alias("region"),
        uniform_choice(rid, "type", FRAUD_TYPES, seed).alias("insurance_type"),
        poisson(rid, "previous", 0.5, seed).alias("num_previous_claims"),
        F.when(keyed_uniform(rid, "police", seed) < 0.3, 1).otherwise(0).alias("police_report_filed"),
        uniform_int(rid, "witnesses", 0, 3, seed).cast("int").alias("witnesses"),
        injury.alias("injury_claim"), vehicle.alias("vehicle_claim"),
        keyed_uniform(rid, "label_noise", seed).alias("_noise"))
    total = F.col("injury_claim") + F.col("vehicle_claim")
    return base.withColumn("total_claim_amount", total).withColumn("claim_amount", total)


def _clipped_normal(mean: float, sd: float) -> tuple[float, float]:
    """Mean and standard deviation of a normal draw whose negative values become 0."""
    z = mean / sd
    below, density = 0.5 * math.erfc(z / math.sqrt(2)), math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    first = mean * (1 - below) + sd * density
    return first, math.sqrt((mean ** 2 + sd ** 2) * (1 - below) + mean * sd * density - first ** 2)


# Mean and standard deviation of each numeric column of the recipes.
FRAUD_MOMENTS = {
    "age": (39.5, 12.0), "months_as_customer": (240.0, math.sqrt((479 ** 2 - 1) / 12)),
    "policy_annual_premium": (1200.0, 300.0), "num_previous_claims": (0.5, math.sqrt(0.5)),
    "police_report_filed": (0.3, math.sqrt(0.3 * 0.7)), "witnesses": (1.5, math.sqrt(15 / 12)),
    "injury_claim": _clipped_normal(5000.0, 10000.0), "vehicle_claim": _clipped_normal(15000.0, 20000.0)}


def strays_from_recipe(features: DataFrame, errors: float = 3.0) -> bool:
    """Whether a column's mean, or the share of a region or type, is off by more than so many standard errors."""
    found = {name: (F.avg(name), *moments) for name, moments in FRAUD_MOMENTS.items()}
    for name, values in (("region", FRAUD_REGIONS), ("insurance_type", FRAUD_TYPES)):
        share = 1 / len(values)
        found |= {value: (F.avg((F.col(name) == value).cast("int")), share, math.sqrt(share * (1 - share))) for value in values}
    row = features.agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, (c, _, _) in found.items()]).first()
    return row["n"] > 0 and any(abs(row[name] - mean) > errors * sd / math.sqrt(row["n"]) for name, (_, mean, sd) in found.items())


def generate_fraud_dataset(spark: SparkSession, n: int, seed: int = 42, fraud_rate: float = 0.15,
                           exact: bool = True) -> DataFrame:
    """Labelled fraud table: fraud when the noisy risk score is at or above its
    (1 - fraud_rate) quantile, linearly interpolated.

    About one independent sample in twenty has a mean or share that is off by more than three
    standard errors. Such a sample is drawn anew as a whole, so every table is close to its
    recipe; the same seed still gives the same table."""
    # Drawn once: the threshold and the labels read the same rows.
    feats = checkpointed(generate_fraud_features(spark, n, seed))
    attempt = 0
    while strays_from_recipe(feats):
        attempt += 1
        feats = checkpointed(generate_fraud_features(spark, n, hash((seed, attempt)) & 0x7FFFFFFF))
    feats = feats.withColumn("_risk", risk_score(F.col("_noise")))
    labelled = label_by_threshold(feats, "_risk", 1.0 - fraud_rate, exact=exact,
                                  out="fraud_reported")
    return labelled.select("claim_id", "age", "months_as_customer", "policy_annual_premium",
                           "region", "insurance_type", "num_previous_claims",
                           "police_report_filed", "witnesses", "injury_claim", "vehicle_claim",
                           "total_claim_amount", "claim_amount", "fraud_reported")
