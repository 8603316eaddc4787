"""Data-quality rules on claims tables.

A rule is a small description (type, column, bounds or value set) that turns
into an aggregate expression counting failing rows. All row rules of a suite
are evaluated in a single aggregation, so the table is scanned once however
many rules there are; ``unique`` rules need their own grouping by the column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import (
    CLAIM_STATUSES,
    INSURANCE_TYPES,
    nan_to_null,
    strict_date,
)

AMOUNT_MIN = 0.01
AMOUNT_MAX = 1000000.0


@dataclass(frozen=True)
class Rule:
    rule_type: str                  # not_null | between | in_set | unique
    column: str
    min_value: float | None = None
    max_value: float | None = None
    values: tuple[str, ...] = field(default_factory=tuple)

    def failures(self) -> Column:
        """Aggregate counting failing rows (row rules only)."""
        c = F.col(self.column)
        if self.rule_type == "not_null":
            return F.count_if(c.isNull())
        if self.rule_type == "between":
            return F.count_if(~c.between(F.lit(self.min_value), F.lit(self.max_value)))
        if self.rule_type == "in_set":
            return F.count_if(~c.isin(list(self.values)))
        raise ValueError(f"{self.rule_type} is not a row rule")


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def between(column: str, lo: float, hi: float) -> Rule:
    return Rule("between", column, lo, hi)


def in_set(column: str, values) -> Rule:
    return Rule("in_set", column, values=tuple(values))


def unique(column: str) -> Rule:
    return Rule("unique", column)


# The eight rules the daily load evaluates, in report order.
LOAD_RULES = [
    not_null("claim_id"), not_null("customer_id"), not_null("policy_id"),
    not_null("claim_date"), not_null("claim_amount"),
    between("claim_amount", AMOUNT_MIN, AMOUNT_MAX),
    in_set("status", CLAIM_STATUSES), in_set("insurance_type", INSURANCE_TYPES),
]


# The stored suite: the load rules without the policy_id and claim_date checks.
STORED_RULES = [r for r in LOAD_RULES
                if not (r.rule_type == "not_null" and r.column in ("policy_id", "claim_date"))]
# The source suite, declared on the raw table.
SOURCE_RULES = [
    not_null("claim_id"), unique("claim_id"), not_null("customer_id"), not_null("policy_id"),
    not_null("claim_date"), not_null("claim_amount"), in_set("insurance_type", INSURANCE_TYPES),
    not_null("region"), in_set("status", CLAIM_STATUSES),
]
# The model suite, declared on the transformed table.
MODEL_RULES = [
    not_null("claim_id"), unique("claim_id"), not_null("region"), not_null("claim_amount"),
    in_set("amount_category", ["Low", "Medium", "High"]), not_null("claim_year"),
    not_null("claim_month"),
]
PRESETS = {"pipeline": LOAD_RULES, "stored": STORED_RULES, "source": SOURCE_RULES,
           "model": MODEL_RULES}


def checked_view(raw: DataFrame) -> DataFrame:
    """Raw claims as the rules see them: unreadable date text and NaN amounts are NULL."""
    cols = []
    for name in raw.columns:
        if name == "claim_date":
            cols.append(strict_date("claim_date").alias("claim_date"))
        elif name == "claim_amount":
            cols.append(nan_to_null("claim_amount").alias("claim_amount"))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failed``: distinct non-null values occurring in more than one row."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column)
           .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return dup.agg(F.count(F.lit(1)).alias("failed"))


def validate(df: DataFrame, rules: list[Rule], ids: list[int] | None = None) -> DataFrame:
    """One row per rule: pos (the rule's position, or its id from ``ids``),
    rule_type, column_name, failed_rows, success.

    Never raises on failures: the verdict is data, and loading goes on.
    """
    ids = list(ids) if ids is not None else list(range(len(rules)))
    row_rules = [(i, r) for i, r in enumerate(rules) if r.rule_type != "unique"]
    parts = []
    if row_rules:
        counts = df.agg(*[r.failures().alias(f"r{i}") for i, r in row_rules])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(ids[i]).alias("pos"), F.lit(r.rule_type).alias("rule_type"),
                     F.lit(r.column).alias("column_name"),
                     F.col(f"r{i}").cast("long").alias("failed_rows"))
            for i, r in row_rules])))
        parts.append(stacked)
    for i, r in enumerate(rules):
        if r.rule_type == "unique":
            parts.append(unique_failures(df, r.column).select(
                F.lit(ids[i]).alias("pos"), F.lit(r.rule_type).alias("rule_type"),
                F.lit(r.column).alias("column_name"), F.col("failed").cast("long").alias("failed_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("pos", "rule_type", "column_name", "failed_rows",
                      (F.col("failed_rows") == 0).alias("success"))


def null_percentage(cols: list[str]) -> Column:
    """100 x NULL cells in ``cols`` / (rows x len(cols)), 2 places, 0 when empty."""
    nulls = None
    for c in cols:
        term = F.count_if(nan_to_null(c).isNull() if c == "claim_amount" else F.col(c).isNull())
        nulls = term if nulls is None else nulls + term
    return F.round(F.coalesce(
        F.try_divide(F.lit(100.0) * nulls, F.count(F.lit(1)) * F.lit(len(cols))), F.lit(0.0)), 2)


def invalid_percentage(col: str, values) -> Column:
    """Percent of rows whose value is NULL or outside ``values``, 2 places, 0 when empty."""
    c = F.col(col)
    bad = F.count_if(c.isNull() | ~c.isin(list(values)))
    return F.round(F.coalesce(
        F.try_divide(F.lit(100.0) * bad, F.count(F.lit(1))), F.lit(0.0)), 2)


NULL_CHECK_COLUMNS = ["claim_id", "customer_id", "claim_amount"]


def load_figures(raw: DataFrame, rules: list[Rule] = LOAD_RULES) -> DataFrame:
    """One pass over a raw extract: row counts, rule failures and percentages.

    Columns: rows_extracted, rows_transformed, null_percentage,
    invalid_percentage, evaluated_rules, successful_rules, validation_success.
    """
    view = checked_view(raw)
    fails = [r.failures() for r in rules]
    successful = None
    for f in fails:
        term = F.when(f == 0, 1).otherwise(0)
        successful = term if successful is None else successful + term
    return view.agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(F.col("claim_amount") > 0).alias("rows_transformed"),
        null_percentage(NULL_CHECK_COLUMNS).alias("null_percentage"),
        invalid_percentage("status", CLAIM_STATUSES).alias("invalid_percentage"),
        F.lit(len(rules)).alias("evaluated_rules"),
        successful.cast("int").alias("successful_rules"),
    ).withColumn("validation_success", F.col("successful_rules") == F.col("evaluated_rules"))


def rules_from_table(rows) -> list[tuple[int, str, Rule]]:
    """Rules declared as rows of (rule_id, suite, rule_type, column_name,
    min_value, max_value, value_set)."""
    out = []
    for r in rows:
        out.append((r["rule_id"], r["suite"], Rule(
            r["rule_type"], r["column_name"], r["min_value"], r["max_value"],
            tuple(r["value_set"] or ()))))
    return out
