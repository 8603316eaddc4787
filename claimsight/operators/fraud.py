"""Labelled fraud data: profile, features, stratified split, weights, risk labels.

Statistics that parameterize a projection (means, standard deviations, a
percentile threshold, class counts) are computed by one aggregation each and
read back as a handful of numbers; the rows themselves stay on executors.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.columns import keyed_uniform
from claimsight.functions.ranking import exact_quantiles, rank_in_groups

LABEL = "fraud_reported"
NUMERIC_FEATURES = ["age", "claim_amount", "policy_annual_premium", "months_as_customer",
                    "num_previous_claims", "police_report_filed", "witnesses", "injury_claim",
                    "vehicle_claim", "total_claim_amount"]
CATEGORICAL_FEATURES = ["insurance_type", "region"]
# The twelve model inputs, in model order.
FEATURES = NUMERIC_FEATURES + [f"{c}_encoded" for c in CATEGORICAL_FEATURES]

# Boosting's fixed weight of the fraud class: the legit share over the fraud share.
BOOSTED_POSITIVE_WEIGHT = 0.85 / 0.15


def profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: rows, columns, NULL cells (NaN counts), positives, label rate,
    and whether every non-null label is 0 or 1."""
    nulls = None
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = (c.isNull() | F.isnan(c)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) \
            else c.isNull()
        term = F.count_if(missing)
        nulls = term if nulls is None else nulls + term
    lab = F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        nulls.cast("long").alias("null_cells"),
        F.count_if(lab == 1).alias("positives"),
        F.coalesce(F.try_divide(F.count_if(lab == 1), F.count(F.lit(1))).cast("double"),
                   F.lit(0.0)).alias("label_rate"),
        (F.count_if(lab.isNotNull() & ~lab.isin(0, 1)) == 0).alias("label_is_binary"))


def sorted_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code): 0-based position of each distinct non-null value in code-point order.

    The window runs over the distinct values only, never over rows."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    return values.select(col, (F.row_number().over(Window.orderBy(col)) - 1).alias(f"{col}_encoded"))


def encode_categories(df: DataFrame, cols=CATEGORICAL_FEATURES) -> DataFrame:
    """Adds ``<col>_encoded`` for each categorical column (NULL for NULL)."""
    out = df
    for c in cols:
        # One row per distinct value: Spark broadcasts it when its measured size allows.
        out = out.join(sorted_codes(df, c), c, "left")
    return out


def standardize(df: DataFrame, cols: list[str], population: bool = True) -> DataFrame:
    """(x - mean) / std per column over its non-null values; constant gives 0,
    NULL stays NULL. One aggregation; the 2 x len(cols) statistics become literals."""
    std = F.stddev_pop if population else F.stddev_samp
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[std(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if m is None:
            scaled = F.lit(None).cast("double")
        elif not s:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(m)) / F.lit(s)
        out.append(scaled.alias(c))
    keep = [F.col(c) for c in df.columns if c not in cols]
    return df.select(*keep, *out)


def feature_matrix(df: DataFrame, key: str = "claim_id", label: str = LABEL) -> DataFrame:
    """Twelve standardized features per case plus the label."""
    encoded = encode_categories(df).select(key, *NUMERIC_FEATURES,
                                           *[f"{c}_encoded" for c in CATEGORICAL_FEATURES], label)
    return standardize(encoded, FEATURES).select(key, *FEATURES, label)


def stratified_split(df: DataFrame, key: str = "claim_id", label: str = LABEL,
                     test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Assigns 'train' or 'test' with exact class counts.

    The test set has ceil(f x n) rows; each class gets floor(f x n_c) test
    rows plus one more for the classes with the largest remainders until the
    total is reached. Within a class, the rows with the smallest keyed draws
    (key, seed) are the test rows, so the split depends only on key, label
    and seed, never on partitioning.
    """
    frac = Fraction(test_fraction).limit_denominator(10 ** 6)
    num, den = frac.numerator, frac.denominator
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    everyone = Window.partitionBy()
    base = F.floor(F.col("_n") * F.lit(num) / F.lit(den))
    rem = (F.col("_n") * F.lit(num)) % F.lit(den)
    total = F.floor((F.sum("_n").over(everyone) * F.lit(num) + F.lit(den - 1)) / F.lit(den))
    alloc = classes.select(label, base.alias("_base"), rem.alias("_rem"), total.alias("_total"))
    alloc = alloc.withColumn("_order", F.row_number().over(
        Window.orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_last())))
    alloc = alloc.withColumn("_extra", F.col("_total") - F.sum("_base").over(everyone))
    quota = alloc.select(label, (F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1)
                                 .otherwise(0)).alias("_quota"))
    drawn = df.withColumn("_u", keyed_uniform(F.col(key), "split", seed))
    ranked = rank_in_groups(drawn, [label], "_u", key, rank_col="_rank")
    return (ranked.join(quota, ranked[label].eqNullSafe(quota[label]))
            .drop(quota[label])
            .withColumn(split_col, F.when(F.col("_rank") <= F.col("_quota"), "test")
                        .otherwise("train"))
            .drop("_u", "_rank", "_quota"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: rows, balanced weight n / (2 n_c), and the boosting weight."""
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return classes.select(
        label, "rows", (n / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.lit(BOOSTED_POSITIVE_WEIGHT)).otherwise(F.lit(1.0))
        .alias("boosted_weight"))


def risk_score(noise: Column | None = None) -> Column:
    """0.2 x previous claims + 0.3 x (1 - police report) + 0.5 x total / 100,000
    (+ 0.2 x noise when given)."""
    r = (F.lit(0.2) * F.col("num_previous_claims")
         + F.lit(0.3) * (F.lit(1) - F.col("police_report_filed"))
         + F.lit(0.5) * F.col("total_claim_amount") / F.lit(100000.0))
    return r if noise is None else r + F.lit(0.2) * noise


def label_by_threshold(df: DataFrame, score: str, q: float = 0.85, exact: bool = True,
                       accuracy: int = 10000, out: str = "risk_label") -> DataFrame:
    """1 where ``score`` is at or above its q-quantile, else 0.

    Exact: linear interpolation between closest ranks (``exact_quantiles``).
    Approximate: ``percentile_approx`` with rank error at most n / accuracy,
    a fixed-size sketch for tables too large for an exact percentile.
    """
    found = (exact_quantiles(df, [], score, {"t": q}) if exact
             else df.agg(F.percentile_approx(score, q, accuracy).alias("t"))).first()
    threshold = found["t"] if found else None
    if threshold is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, F.when(F.col(score) >= F.lit(float(threshold)), 1)
                         .when(F.col(score).isNotNull(), 0).cast("int"))
