"""Approximate aggregates for tables too large for exact ones.

Both helpers merge fixed-size sketches (HyperLogLog++ registers, Greenwald-
Khanna summaries) in the partial aggregation, so the shuffle carries one
sketch per group and map task, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str,
                       rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct non-null ``value`` per ``key``: HyperLogLog++ (relative standard
    error ``rsd``), recounted exactly for groups whose estimate is below
    ``exact_below``.

    HLL register collisions make small counts slightly off; small groups are
    cheap to count exactly, so they are. The recount reads only rows of the
    small groups, through a semi-join against the list of those groups.
    """
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(key)
    exact = (df.join(small, key, "left_semi").where(F.col(value).isNotNull())
             .groupBy(key).agg(F.countDistinct(value).alias("_exact")))
    return est.join(exact, key, "left").select(
        key, F.coalesce("_exact", "_est").cast("long").alias(name))


def approx_quantiles_by(df: DataFrame, key: str, value: str, count_name: str,
                        quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` plus the exact row count.

    ``percentile_approx`` returns values that occur in the group, with rank
    error at most n / ``accuracy``.
    """
    names = list(quantiles)
    qs = F.percentile_approx(value, [float(quantiles[n]) for n in names], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), qs.alias("_q"))
    return agg.select(key, count_name,
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
