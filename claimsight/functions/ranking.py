"""Global ranks and running sums without a single-partition window.

A window ordered over a whole table (or over a low-cardinality group such as
a 0/1 label) runs in one task. Instead, rows are bucketed by the sort key,
each bucket is totalled, the (few) bucket totals are prefix-summed per group,
and each row's rank is its bucket's offset plus its rank inside the bucket.
The in-bucket window is partitioned by (group, bucket), so the work spreads
over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import checkpointed

#: Buckets of [0, 1]: fine enough that even a trillion rows leave about a million in each,
#: and that crowded scores fall apart. One task adds up at most this many totals of a group.
BUCKETS = 1 << 20


def unit_bucket(c: Column, buckets: int) -> Column:
    """Bucket of a value in [0, 1] (values outside are clamped to the ends)."""
    return F.least(F.greatest(F.floor(c * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")


def rank_in_groups(df: DataFrame, groups: list[str], order: str, tie: str,
                   buckets: int = BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Adds the 1-based position of each row within ``groups`` by ``order``
    (a value in [0, 1], e.g. a keyed uniform draw), ties by ``tie``.

    ``tie`` should be a unique key: rows with equal keys draw
    equal values and therefore share one bucket."""
    b = "_bucket"
    with_b = df.withColumn(b, unit_bucket(F.col(order), buckets))
    sizes = with_b.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*groups, b, (F.sum("_size").over(
        Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    inner = Window.partitionBy(*groups, b).orderBy(F.col(order), F.col(tie))
    return (with_b.join(offsets, [*groups, b])
            .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0))
                                   + F.row_number().over(inner)).cast("long"))
            .drop(b, "_offset"))


def exact_auc(scored: DataFrame, by: list[str], score: str, label: str,
              buckets: int = BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group, tied scores counting one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    tied) / (positives x negatives). Rows are first counted per distinct
    score; the running count of negatives below each score uses bucketed
    prefix sums, so no task sees more than one bucket of distinct scores.
    Returns ``by`` + positives, negatives, roc_auc (NULL without both classes).
    """
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"))
    b = "_bucket"
    with_b = per_score.withColumn(b, unit_bucket(F.col(score), buckets))
    totals = with_b.groupBy(*by, b).agg(F.sum("_neg").alias("_bneg"))
    offsets = totals.select(*by, b, F.coalesce(F.sum("_bneg").over(
        Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    inner = (Window.partitionBy(*by, b).orderBy(score)
             .rowsBetween(Window.unboundedPreceding, -1))
    below = (with_b.join(offsets, [*by, b])
             .withColumn("_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(inner), F.lit(0))))
    return below.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg"))).alias("_credit"),
    ).select(*by, "positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_credit") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float],
                    buckets: int = 64) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between closest ranks.

    One row per group with a column for each name in ``shares``; null values are
    left out. A sketch cuts each group into buckets of about equal size, their
    counts tell which ones hold the wanted ranks, and only those are ordered, so
    no task holds a group's values.
    """
    def same(a: str, b: str) -> Column:
        found = F.lit(True)
        for key in keys:
            found = found & F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}"))
        return found

    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    cuts = F.percentile_approx("_v", [k / buckets for k in range(1, buckets)], F.lit(100 * buckets)).alias("_cuts")
    if keys:
        cut = counted.alias("a").join(checkpointed(counted.groupBy(*keys).agg(cuts)).alias("b"), same("a", "b")).select("a.*", "_cuts")
    else:
        cut = counted.withColumn("_cuts", checkpointed(counted.agg(cuts)).scalar())
    placed = cut.select(
        *keys, "_v", "_n", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_bucket"))
    group = Window.partitionBy(*keys)
    sums = placed.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_in")).select(
        "*", F.sum("_in").over(group.orderBy("_bucket")).alias("_upto"), F.sum("_in").over(group).alias("_all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(float(q)) * (F.col("_all") - 1)).alias("at"))
                                 for name, q in shares.items()]))
    ranks = sums.select("*", wanted.alias("_w")).select(
        "*", F.explode(F.array_distinct(F.array(F.floor("_w.at"), F.ceil("_w.at")))).alias("_rank"))
    ranks = ranks.where((F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_in")))
    ranks = checkpointed(ranks)  # a few rows per group
    hit = ranks.select(*keys, "_bucket").distinct()
    inside = placed.alias("a").join(hit.alias("b"), same("a", "b") & (F.col("a._bucket") == F.col("b._bucket")),
                                    "left_semi")
    ordered = inside.withColumn("_to", F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy("_v")))
    local = F.col("b._rank") - (F.col("b._upto") - F.col("b._in"))
    found = ordered.alias("a").join(
        ranks.alias("b"), same("a", "b") & (F.col("a._bucket") == F.col("b._bucket"))
        & (local < F.col("a._to")) & (local >= F.col("a._to") - F.col("a._n")))
    # The value at the lower rank counts by its nearness to the position, and so does the upper one.
    part = F.col("_v") * (F.lit(1.0) - F.abs(F.col("_w.at") - F.col("_rank")))
    found = found.select(*[F.col(f"a.{key}").alias(key) for key in keys], F.col("_w.name").alias("_name"), part.alias("_part"))
    return found.groupBy(*keys).agg(*[F.sum(F.when(F.col("_name") == name, F.col("_part"))).alias(name)
                                      for name in shares])


def distribution_distance(values: DataFrame, by: str, value: str, side: str) -> DataFrame:
    """Per group: values and mean of both sides, and the largest distance between their distributions.

    ``side`` is a boolean column; the columns ``n0``, ``mean0`` are of its false rows and
    ``n1``, ``mean1`` of its true ones. ``distance`` is the largest difference, over all
    numbers, between the shares of values at or below it; null if a side is empty. Null and
    NaN values are left out.

    Values are counted and cut into ranges over all groups at once. A range's running counts
    start at the totals of the ranges before it, so no task orders a whole group.
    """
    x = F.col(value).cast("double")
    counted = values.where(x.isNotNull() & ~F.isnan(x)).groupBy(by, x.alias("_v")).agg(
        F.count_if(~F.col(side)).alias("_a"), F.count_if(F.col(side)).alias("_b"))
    # Stored, so that a range keeps its values when a task is repeated.
    ranged = checkpointed(counted.repartitionByRange(by, "_v").withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy(by, "_range").agg(
        *[F.sum(c).alias(f"{c}_in") for c in ("_a", "_b")],
        *[F.sum(F.col(c) * F.col("_v")).alias(f"{c}_sum") for c in ("_a", "_b")])
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(by)
    offsets = totals.select(
        by, "_range", *[F.coalesce(F.sum(f"{c}_in").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_a", "_b")],
        *[F.sum(f"{c}_in").over(whole).alias(f"{c}_n") for c in ("_a", "_b")],
        *[F.sum(f"{c}_sum").over(whole).alias(f"{c}_total") for c in ("_a", "_b")])
    upto = Window.partitionBy(by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    share = [F.try_divide(F.col(f"{c}_before") + F.sum(c).over(upto), F.col(f"{c}_n")) for c in ("_a", "_b")]
    placed = ranged.join(offsets, [by, "_range"]).select("*", F.abs(share[0] - share[1]).alias("_apart"))
    return placed.groupBy(by).agg(
        *[F.first(f"{c}_n").alias(f"n{k}") for k, c in enumerate(("_a", "_b"))],
        *[F.first(F.try_divide(f"{c}_total", f"{c}_n")).alias(f"mean{k}") for k, c in enumerate(("_a", "_b"))],
        F.max("_apart").alias("distance"))
