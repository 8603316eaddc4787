"""Evaluation of scored tables: metrics, reports, champion choice and gates.

Input is any table with an actual label, a 0/1 prediction and optionally a
probability, grouped by model or variant. Metrics come from confusion counts
(four conditional counts in one aggregation), so they need no collect and
no sort. Fraud (1) is the positive class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.columns import keyed_uniform, safe_ratio
from claimsight.functions.ranking import exact_auc, unit_bucket

STAGES = [("5%", 0.05), ("25%", 0.25), ("50%", 0.5), ("100%", 1.0)]
SAMPLE_BUCKETS = 1 << 16


def confusion_counts(scored: DataFrame, by: list[str], actual: str = "actual",
                     prediction: str = "prediction") -> DataFrame:
    """``by`` + tp, fp, fn, tn, rows."""
    a, p = F.col(actual), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"))


def f1_from(precision: Column, recall: Column) -> Column:
    return safe_ratio(F.lit(2.0) * precision * recall, precision + recall)


def metric_columns(prefix: str = "") -> dict[str, Column]:
    """Accuracy and class-1 precision, recall, F1 from tp/fp/fn/tn/rows columns;
    a zero denominator gives 0."""
    tp, fp, fn, tn, n = (F.col(prefix + c) for c in ("tp", "fp", "fn", "tn", "rows"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return {"accuracy": safe_ratio(tp + tn, n), "precision": precision, "recall": recall,
            "f1": f1_from(precision, recall)}


def binary_metrics(scored: DataFrame, by: list[str], digits: int | None = 4,
                   actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """``by`` + rows, accuracy, precision, recall, f1 (rounded half up when ``digits``)."""
    counts = confusion_counts(scored, by, actual, prediction)
    m = metric_columns()
    rnd = (lambda c: F.round(c, digits)) if digits is not None else (lambda c: c)
    return counts.select(*by, "rows", *[rnd(c).alias(k) for k, c in m.items()])


def roc_auc(scored: DataFrame, by: list[str], score: str = "fraud_probability",
            actual: str = "actual") -> DataFrame:
    """Exact ROC AUC per group with positives and negatives."""
    return exact_auc(scored, by, score, actual)


def confusion_matrix(scored: DataFrame, by: list[str], actual: str = "actual",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows per group, one per (actual, predicted), zero cells kept."""
    counts = confusion_counts(scored, by, actual, prediction)
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(name).cast("long").alias("rows"))
        for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*by, F.inline(cells))


def classification_report(scored: DataFrame, by: list[str], actual: str = "actual",
                          prediction: str = "prediction") -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with
    precision, recall, f1 and support, unrounded."""
    c = confusion_counts(scored, by, actual, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = f1_from(p1, r1), f1_from(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, n)

    def weighted(m0, m1):
        return safe_ratio(s0 * m0 + s1 * m1, n)

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f1_0, s0),
        entry("1", p1, r1, f1_1, s1),
        entry("accuracy", F.lit(None), F.lit(None), acc, n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n))
    return c.select(*by, F.inline(entries))


def select_champion(scored: DataFrame, candidates: list[str], min_accuracy: float = 0.75,
                    model_col: str = "model") -> DataFrame:
    """One row: the candidate with the highest F1 (earlier candidate on ties),
    its F1 and accuracy, and whether it is promoted (accuracy >= floor).
    Nothing else is promoted in its place. All NULL without candidate rows."""
    pos = F.lit(None).cast("int")
    for i, name in enumerate(candidates):
        pos = F.when(F.col(model_col) == name, F.lit(i)).otherwise(pos)
    m = binary_metrics(scored.where(F.col(model_col).isin(candidates)), [model_col], digits=None)
    best = m.agg(F.max_by(F.struct(F.col(model_col).alias("best_model"), "f1", "accuracy"),
                          F.struct("f1", (-pos).alias("earlier"))).alias("b"))
    return best.select("b.best_model", "b.f1", "b.accuracy",
                       (F.col("b.accuracy") >= min_accuracy).alias("promoted"))


def staged_gate(scored: DataFrame, key: str = "claim_id", stages=STAGES, floor: float = 0.70,
                seed: int = 42, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Accuracy and F1 on independent random samples of growing size.

    Stage p samples max(1, floor(n x p)) rows without replacement: the rows
    with the smallest keyed draws for that stage, ties by key. Rows are counted
    per stage and bucket of draws, and only those of the one bucket in which a
    sample ends are looked at one by one. Status is ROLLBACK when accuracy is
    below ``floor``; stages after the first ROLLBACK are omitted.
    """
    by = ["stage_no", "stage", "traffic_pct"]
    staged = scored.select(key, actual, prediction, F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.lit(p).alias("traffic_pct"))
        for i, (name, p) in enumerate(stages)])))
    draw = keyed_uniform(F.concat_ws(":", F.col("stage"), F.col(key).cast("string")), "stage_sample", seed)
    staged = staged.withColumn("_u", draw).withColumn("_bucket", unit_bucket(F.col("_u"), SAMPLE_BUCKETS))
    stage = Window.partitionBy("stage_no")
    summed = (confusion_counts(staged, [*by, "_bucket"], actual, prediction)
              .withColumn("_upto", F.sum("rows").over(stage.orderBy("_bucket")))
              .withColumn("sample_size", F.greatest(F.lit(1), F.floor(
                  F.sum("rows").over(stage) * F.col("traffic_pct"))).cast("long")))
    cut = summed.where("_upto > sample_size and _upto - rows < sample_size").select(
        "stage_no", "_bucket", "sample_size", (F.col("sample_size") - F.col("_upto") + F.col("rows")).alias("_left"))
    last = (staged.join(F.broadcast(cut), ["stage_no", "_bucket"])  # one row per stage
            .withColumn("_rank", F.row_number().over(stage.orderBy("_u", key))).where("_rank <= _left"))
    by.append("sample_size")
    cells = ["tp", "fp", "fn", "tn", "rows"]
    counts = (summed.where("_upto <= sample_size").select(*by, *cells)
              .unionByName(confusion_counts(last, by, actual, prediction))
              .groupBy(*by).agg(*[F.sum(c).alias(c) for c in cells]))
    m = metric_columns()
    out = counts.select("stage_no", "stage", "traffic_pct", "sample_size",
                        m["accuracy"].alias("accuracy"), m["f1"].alias("f1"))
    out = out.withColumn("status", F.when(F.col("accuracy") < floor, "ROLLBACK").otherwise("OK"))
    earlier_fail = F.max(F.when(F.col("status") == "ROLLBACK", 1).otherwise(0)).over(
        Window.orderBy("stage_no").rowsBetween(Window.unboundedPreceding, -1))
    return (out.withColumn("_before", F.coalesce(earlier_fail, F.lit(0)))
            .where(F.col("_before") == 0).orderBy("stage_no")
            .select("stage", "traffic_pct", "sample_size", "accuracy", "f1", "status"))


def compare_variants(scored: DataFrame, base: str, other: str, key: str = "claim_id",
                     model_col: str = "model") -> DataFrame:
    """Accuracy and F1 of two variants over the cases both scored, with deltas.

    Rows are paired per case in one aggregation by key (no self-join)."""
    pair = (scored.where(F.col(model_col).isin(base, other))
            .groupBy(key).agg(
                F.max(F.when(F.col(model_col) == base, F.col("actual"))).alias("ba"),
                F.max(F.when(F.col(model_col) == base, F.col("prediction"))).alias("bp"),
                F.max(F.when(F.col(model_col) == other, F.col("actual"))).alias("oa"),
                F.max(F.when(F.col(model_col) == other, F.col("prediction"))).alias("op"),
                F.count_if(F.col(model_col) == base).alias("nb"),
                F.count_if(F.col(model_col) == other).alias("no"))
            .where((F.col("nb") > 0) & (F.col("no") > 0)))

    def counts(prefix, a, p):
        a, p = F.col(a), F.col(p)
        return [F.count_if((a == 1) & (p == 1)).alias(prefix + "tp"),
                F.count_if((a == 0) & (p == 1)).alias(prefix + "fp"),
                F.count_if((a == 1) & (p == 0)).alias(prefix + "fn"),
                F.count_if((a == 0) & (p == 0)).alias(prefix + "tn"),
                F.count(F.lit(1)).alias(prefix + "rows")]

    c = pair.agg(*counts("b_", "ba", "bp"), *counts("o_", "oa", "op"))
    bm, om = metric_columns("b_"), metric_columns("o_")
    return c.select(
        F.col("b_rows").cast("long").alias("cases"),
        F.round(bm["accuracy"], 4).alias("base_accuracy"), F.round(bm["f1"], 4).alias("base_f1"),
        F.round(om["accuracy"], 4).alias("other_accuracy"), F.round(om["f1"], 4).alias("other_f1"),
        F.round(om["accuracy"] - bm["accuracy"], 4).alias("accuracy_delta"),
        F.round(om["f1"] - bm["f1"], 4).alias("f1_delta"))


def _pct(c: Column) -> Column:
    return F.format_string("%.2f%%", F.round(c * F.lit(100.0), 2))


def fairness_audit(audited: DataFrame, group: str, threshold: float = 0.05,
                   actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Per group: actual and predicted positive rates, their gap, the same as
    two-decimal percentages, and a review flag for gaps above ``threshold``."""
    rates = audited.groupBy(group).agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(actual).alias("actual_rate"), F.avg(prediction).alias("predicted_rate"))
    disparity = F.abs(F.col("actual_rate") - F.col("predicted_rate"))
    return rates.select(
        group, "cases", "actual_rate", "predicted_rate", disparity.alias("disparity"),
        _pct(F.col("actual_rate")).alias("actual_pct"),
        _pct(F.col("predicted_rate")).alias("predicted_pct"),
        _pct(disparity).alias("disparity_pct"),
        (disparity > threshold).alias("review"))
