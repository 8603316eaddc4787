"""Daily load jobs: validation, transform, table replacement and ingest.

The daily job reads an extract with its declared schema, evaluates the load
rules (never blocking on failures), writes the transformed claims as a table
replaced in full and sorted by claim_id, and reports one row of run figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.columns import strict_date
from claimsight.operators import claims as claim_ops
from claimsight.operators import quality as q
from claimsight.session import stable_key, state_dir
from claimsight.sources.files import publish_table, read_table
from claimsight.sources.tables import CLAIM_EXTRACTS, CLAIMS_TRANSFORMED, load

ETL_RUN_SCHEMA = T.StructType([
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("rows_transformed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("null_percentage", T.DoubleType()),
    T.StructField("invalid_percentage", T.DoubleType()),
    T.StructField("evaluated_rules", T.IntegerType()),
    T.StructField("successful_rules", T.IntegerType()),
    T.StructField("validation_success", T.BooleanType()),
    T.StructField("completeness", T.DoubleType()),
])

INGESTED_SCHEMA = T.StructType([
    f if f.name != "claim_date" else T.StructField("claim_date", T.DateType())
    for f in CLAIM_EXTRACTS.fields])


def claims_table(tables_dir: str) -> str:
    """Name of the catalog table that loader and dashboard share for one folder of tables."""
    return f"insurance_{stable_key(tables_dir)}.claims_transformed"


def load_claims(raw: DataFrame, table_path: str, name: str | None = None) -> DataFrame:
    """Replace the transformed claims table in full, with its declared columns, order and types."""
    claims = claim_ops.conform(claim_ops.transform_claims(raw), CLAIMS_TRANSFORMED)
    return publish_table(claims, table_path, "claim_id", name=name)


def run_claims_etl(raw: DataFrame, table_path: str, name: str | None = None) -> DataFrame:
    """Validate, transform and load one extract; return the run figures.

    Rule failures are reported, never raised. The table is replaced in full,
    so a rerun over the same extract gives the same table and figures. Columns
    that the extract lacks count as null. With a ``name`` the table can be read
    from the catalog by that name.
    """
    spark = raw.sparkSession
    raw = claim_ops.conform(raw, CLAIM_EXTRACTS)
    figures = q.load_figures(raw).first()
    loaded = load_claims(raw, table_path, name).count()
    row = (figures["rows_extracted"], figures["rows_transformed"], loaded,
           float(figures["null_percentage"]), float(figures["invalid_percentage"]),
           int(figures["evaluated_rules"]), int(figures["successful_rules"]),
           bool(figures["validation_success"]), None)
    # Completeness is rounded half up by Spark (Python's round goes half to even).
    return (spark.createDataFrame([row], ETL_RUN_SCHEMA)
            .withColumn("completeness",
                        F.round(F.coalesce(F.try_divide(F.col("rows_loaded") * F.lit(100.0),
                                                        F.col("rows_extracted")),
                                           F.lit(0.0)), 2)))


def claims_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily claims job over the whole extract table; one row of run figures."""
    raw = load(spark, tables_dir, "claim_extracts")
    return run_claims_etl(raw, state_dir(spark, "claims_table", tables_dir), claims_table(tables_dir))


def claims_transformed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transformed claims table as the daily job writes it, read back."""
    raw = load(spark, tables_dir, "claim_extracts")
    return load_claims(raw, state_dir(spark, "claims_table", tables_dir), claims_table(tables_dir))


CLAIMS_TRANSFORMED_LOAD_SQL = """
SELECT claim_id, customer_id, policy_id, d AS claim_date, claim_amount, insurance_type,
       upper(region) AS region, status, CAST(year(d) AS INTEGER) AS claim_year,
       CAST(month(d) AS INTEGER) AS claim_month,
       CASE WHEN claim_amount < 1000 THEN 'Low' WHEN claim_amount < 10000 THEN 'Medium'
            ELSE 'High' END AS amount_category
FROM (SELECT *, CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS d
      FROM claim_extracts WHERE claim_amount > 0 AND NOT isnan(claim_amount))"""


def reconcile_load(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Claims of which the stored table has another number of rows than were delivered, and why.

    Both sides are counted per claim_id (null ids as one group) in one shuffle. Rows without
    an amount above zero are left out on purpose; any other difference is ``unexplained_rows``.
    """
    amount = F.col("claim_amount")
    missing = amount.isNull() | F.isnan(amount)
    both = delivered.select("claim_id", F.lit(1).alias("delivered"), F.lit(0).alias("stored"), missing.alias("missing"),
                            (~missing & (amount <= 0)).alias("not_positive")).unionByName(
        stored.select("claim_id", F.lit(0).alias("delivered"), F.lit(1).alias("stored"), F.lit(False).alias("missing"),
                      F.lit(False).alias("not_positive")))
    counts = both.groupBy("claim_id").agg(
        F.sum("delivered").alias("delivered_rows"), F.sum("stored").alias("stored_rows"),
        F.count_if("missing").alias("amount_missing"), F.count_if("not_positive").alias("amount_not_positive"))
    return counts.where("delivered_rows <> stored_rows").withColumn(
        "unexplained_rows", F.expr("delivered_rows - stored_rows - amount_missing - amount_not_positive"))


def claims_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load, read the stored table by name and explain which delivered rows it lacks."""
    claims_etl_run(spark, tables_dir)
    return reconcile_load(load(spark, tables_dir, "claim_extracts"),
                          read_table(spark, claims_table(tables_dir), CLAIMS_TRANSFORMED))


CLAIMS_LOAD_RECONCILIATION_SQL = """
SELECT claim_id, count(*) AS delivered_rows,
       count(*) FILTER (WHERE claim_amount > 0 AND NOT isnan(claim_amount)) AS stored_rows,
       count(*) FILTER (WHERE claim_amount IS NULL OR isnan(claim_amount)) AS amount_missing,
       count(*) FILTER (WHERE claim_amount <= 0) AS amount_not_positive, 0 AS unexplained_rows
FROM claim_extracts GROUP BY claim_id HAVING delivered_rows <> stored_rows"""


def ingest_extracts(raw: DataFrame, path: str) -> None:
    """Type raw extract rows into a table partitioned by extract_date.

    ``claim_day`` is the typed claim date. Rows whose claim_date text is not an
    exact real day have the reason 'bad_claim_date'. Good and quarantined rows
    of a day lie in one folder, so ingesting an extract again replaces both.
    """
    day = strict_date("claim_date")
    bad = F.col("claim_date").isNotNull() & day.isNull()
    typed = raw.select("*", day.alias("claim_day"), F.when(bad, "bad_claim_date").alias("reason"))
    # Rebalance by day: few files per extract folder, while adaptive
    # execution still splits a day too large for one task.
    (typed.hint("rebalance", "extract_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("extract_date").parquet(path))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The typed claims rows."""
    good = spark.read.parquet(path).where("reason is null").drop("claim_date", "reason")
    return good.withColumnRenamed("claim_day", "claim_date").select(*INGESTED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rows that could not be typed, as delivered, with a reason."""
    return spark.read.parquet(path).where("reason is not null").select(*CLAIM_EXTRACTS.fieldNames(), "reason")


def claims_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claims rows after ingest (quarantined rows are kept aside)."""
    path = state_dir(spark, "claims_ingest", tables_dir)
    ingest_extracts(load(spark, tables_dir, "claim_extracts"), path)
    return read_ingested(spark, path)


CLAIMS_EXTRACT_INGEST_SQL = """
SELECT claim_id, customer_id, policy_id,
       CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
       claim_amount, insurance_type, region, status, extract_date, updated_at, source_file
FROM claim_extracts
WHERE claim_date IS NULL
   OR (regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(claim_date, '%Y-%m-%d') IS NOT NULL)"""


def claims_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight load rules on the raw extract: failing rows and verdict per rule."""
    raw = load(spark, tables_dir, "claim_extracts")
    return q.validate(q.checked_view(raw), q.LOAD_RULES).drop("pos")


CLAIMS_VALIDATION_REPORT_SQL = """
WITH v AS (
  SELECT claim_id, customer_id, policy_id,
         CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(claim_date, '%Y-%m-%d') END AS claim_date,
         CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount,
         status, insurance_type
  FROM claim_extracts),
f AS (
  SELECT 'not_null' AS rule_type, 'claim_id' AS column_name,
         count(*) FILTER (WHERE claim_id IS NULL) AS failed_rows FROM v
  UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM v
  UNION ALL SELECT 'not_null', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM v
  UNION ALL SELECT 'not_null', 'claim_date', count(*) FILTER (WHERE claim_date IS NULL) FROM v
  UNION ALL SELECT 'not_null', 'claim_amount', count(*) FILTER (WHERE claim_amount IS NULL) FROM v
  UNION ALL SELECT 'between', 'claim_amount',
         count(*) FILTER (WHERE NOT (claim_amount BETWEEN 0.01 AND 1000000)) FROM v
  UNION ALL SELECT 'in_set', 'status', count(*) FILTER (WHERE status NOT IN
         ('Approved', 'Denied', 'Pending', 'Under Review', 'Settled')) FROM v
  UNION ALL SELECT 'in_set', 'insurance_type', count(*) FILTER (WHERE insurance_type NOT IN
         ('Auto', 'Health', 'Home', 'Life', 'Travel')) FROM v)
SELECT rule_type, column_name, failed_rows, failed_rows = 0 AS success FROM f"""


def evaluate_rule_suites(rules: DataFrame, raw: DataFrame) -> DataFrame:
    """Evaluate declared rules: suite 'model' on the transformed claims, the
    others on the raw extract (unreadable dates and NaN amounts as NULL).

    The rules table is configuration, so its rows are read on the driver to
    build one aggregation per target table; the claims are never collected.
    """
    parsed = q.rules_from_table([r.asDict() for r in rules.collect()])
    targets = {"model": claim_ops.transform_claims(raw), "raw": q.checked_view(raw)}
    parts = []
    for target, df in targets.items():
        chosen = [(rid, rule) for rid, suite, rule in parsed
                  if (suite == "model") == (target == "model")]
        if chosen:
            parts.append(q.validate(df, [r for _, r in chosen], [rid for rid, _ in chosen]))
    if not parts:
        return rules.select("rule_id", "suite", "rule_type", "column_name",
                            F.lit(None).cast("long").alias("failed_count"), F.lit(None).cast("boolean").alias("success"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return (rules.select("rule_id", "suite", "rule_type", "column_name")
            .join(results.select(F.col("pos").alias("rule_id"),
                                 F.col("failed_rows").alias("failed_count"), "success"),
                  "rule_id", "left")
            .select("rule_id", "suite", "rule_type", "column_name", "failed_count", "success"))


def claims_validation_suites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared rule suite evaluated against raw or transformed claims."""
    return evaluate_rule_suites(load(spark, tables_dir, "quality_rules"),
                                load(spark, tables_dir, "claim_extracts"))


CLAIMS_ETL_RUN_SQL = """
WITH v AS (
  SELECT claim_id, customer_id, policy_id, status, insurance_type,
         CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(claim_date, '%Y-%m-%d') END AS claim_date,
         CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount
  FROM claim_extracts),
f AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE claim_amount > 0) AS transformed,
    count(*) FILTER (WHERE claim_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
      + count(*) FILTER (WHERE claim_amount IS NULL) AS null_cells,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN
      ('Approved', 'Denied', 'Pending', 'Under Review', 'Settled')) AS invalid_rows,
    (count(*) FILTER (WHERE claim_id IS NULL) = 0)::INT
      + (count(*) FILTER (WHERE customer_id IS NULL) = 0)::INT
      + (count(*) FILTER (WHERE policy_id IS NULL) = 0)::INT
      + (count(*) FILTER (WHERE claim_date IS NULL) = 0)::INT
      + (count(*) FILTER (WHERE claim_amount IS NULL) = 0)::INT
      + (count(*) FILTER (WHERE NOT (claim_amount BETWEEN 0.01 AND 1000000)) = 0)::INT
      + (count(*) FILTER (WHERE status NOT IN
           ('Approved', 'Denied', 'Pending', 'Under Review', 'Settled')) = 0)::INT
      + (count(*) FILTER (WHERE insurance_type NOT IN
           ('Auto', 'Health', 'Home', 'Life', 'Travel')) = 0)::INT AS ok_rules
  FROM v)
SELECT n AS rows_extracted, transformed AS rows_transformed, transformed AS rows_loaded,
       coalesce(round(100.0 * null_cells / nullif(3 * n, 0), 2), 0.0) AS null_percentage,
       coalesce(round(100.0 * invalid_rows / nullif(n, 0), 2), 0.0) AS invalid_percentage,
       8 AS evaluated_rules, ok_rules AS successful_rules, ok_rules = 8 AS validation_success,
       coalesce(round(100.0 * transformed / nullif(n, 0), 2), 0.0) AS completeness
FROM f"""
