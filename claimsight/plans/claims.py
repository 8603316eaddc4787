"""Claims jobs: dashboard figures, current state, history, risk and summaries.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. The
``*_SQL`` constants state the same result in plain SQL over the tables as
views; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import claims as ops
from claimsight.sources.tables import load

# Shared SQL fragments: a usable positive amount and a strictly parsed date.
_POSITIVE = "claim_amount > 0 AND NOT isnan(claim_amount)"
_DAY = ("CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END")
# Version order: newest update, then latest extract; remaining ties prefer
# non-null values, column by column (what a max over the row struct does).
_VERSION_ORDER = ("updated_at DESC, extract_date DESC, customer_id DESC NULLS LAST, "
                  "policy_id DESC NULLS LAST, claim_date DESC NULLS LAST, "
                  "claim_amount DESC NULLS LAST, insurance_type DESC NULLS LAST, "
                  "region DESC NULLS LAST, status DESC NULLS LAST, source_file DESC NULLS LAST")
_CURRENT = f"""
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {_VERSION_ORDER}) AS rn
    FROM claim_extracts WHERE claim_id IS NOT NULL) WHERE rn = 1)"""


def _raw(spark, tables_dir):
    return load(spark, tables_dir, "claim_extracts")


def _transformed(spark, tables_dir):
    return ops.transform_claims(_raw(spark, tables_dir))


def claims_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total valid claim amount and count per upper-cased region (bar chart)."""
    return ops.region_totals(_transformed(spark, tables_dir))


CLAIMS_REGION_TOTALS_SQL = f"""
SELECT upper(region) AS region, count(*) AS claims, sum(claim_amount) AS total_amount
FROM claim_extracts WHERE {_POSITIVE} AND region IS NOT NULL GROUP BY 1"""


def claims_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of transformed claims per insurance type (pie chart)."""
    return ops.share_by(_transformed(spark, tables_dir), "insurance_type")


CLAIMS_TYPE_SHARE_SQL = f"""
SELECT insurance_type, count(*) AS claims, count(*) / sum(count(*)) OVER () AS share
FROM claim_extracts WHERE {_POSITIVE} GROUP BY 1"""


def claims_amount_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed claims per amount band."""
    return ops.value_counts(_transformed(spark, tables_dir), "amount_category")


CLAIMS_AMOUNT_CATEGORY_COUNTS_SQL = f"""
SELECT CASE WHEN claim_amount < 1000 THEN 'Low' WHEN claim_amount < 10000 THEN 'Medium'
            ELSE 'High' END AS amount_category, count(*) AS claims
FROM claim_extracts WHERE {_POSITIVE} GROUP BY 1"""


def claims_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed claims per calendar month of the claim date."""
    return ops.monthly_counts(_transformed(spark, tables_dir))


CLAIMS_MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS claim_year, CAST(month(d) AS INTEGER) AS claim_month,
       strftime(d, '%Y-%m') AS period, count(*) AS claims
FROM (SELECT {_DAY} AS d FROM claim_extracts WHERE {_POSITIVE})
WHERE d IS NOT NULL GROUP BY 1, 2, 3"""


def claims_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 transformed claims in claim id order, ranked."""
    return ops.preview(_raw(spark, tables_dir), 100)


CLAIMS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY claim_id ASC NULLS LAST, updated_at ASC NULLS LAST,
                               extract_date ASC NULLS LAST) AS INTEGER) AS rank,
       claim_id, customer_id, policy_id, {_DAY} AS claim_date, claim_amount, insurance_type,
       upper(region) AS region, status, CAST(year({_DAY}) AS INTEGER) AS claim_year,
       CAST(month({_DAY}) AS INTEGER) AS claim_month,
       CASE WHEN claim_amount < 1000 THEN 'Low' WHEN claim_amount < 10000 THEN 'Medium'
            ELSE 'High' END AS amount_category
FROM claim_extracts WHERE {_POSITIVE}
ORDER BY claim_id ASC NULLS LAST, updated_at ASC NULLS LAST, extract_date ASC NULLS LAST
LIMIT 100"""


def claims_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the transformed claims table."""
    return ops.dashboard_kpis(_transformed(spark, tables_dir))


CLAIMS_DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS total_claims, sum(claim_amount) AS total_amount,
       sum(claim_amount) / count(*) AS avg_amount,
       count(DISTINCT upper(region)) AS distinct_regions
FROM claim_extracts WHERE {_POSITIVE}"""


def claims_region_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and amounts by region and type, with region subtotals and a total."""
    return ops.region_type_rollup(_transformed(spark, tables_dir))


CLAIMS_REGION_TYPE_ROLLUP_SQL = f"""
SELECT CASE grouping(region, insurance_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'region'
            ELSE 'all' END AS level,
       region, insurance_type, count(*) AS claims, sum(claim_amount) AS total_amount
FROM (SELECT upper(region) AS region, insurance_type, claim_amount
      FROM claim_extracts WHERE {_POSITIVE})
GROUP BY ROLLUP (region, insurance_type)"""


def customer_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's five newest current claims."""
    columns = ["claim_id", "customer_id", "claim_date", "claim_amount", "status"]
    return ops.customer_claim_history(ops.current_state(_raw(spark, tables_dir), columns), 5)


CUSTOMER_CLAIM_HISTORY_SQL = f"""
WITH {_CURRENT}
SELECT customer_id, CAST(rank AS INTEGER) AS rank, claim_id, claim_date, claim_amount, status
FROM (SELECT customer_id, claim_id, {_DAY} AS claim_date, claim_amount, status,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY {_DAY} DESC NULLS LAST, claim_id ASC) AS rank
      FROM current WHERE customer_id IS NOT NULL)
WHERE rank <= 5"""


def claim_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based risk score of every current claim."""
    columns = ["claim_id", "customer_id", "claim_date", "claim_amount"]
    return ops.claim_risk_scores(ops.current_state(_raw(spark, tables_dir), columns))


CLAIM_RISK_SCORES_SQL = f"""
WITH {_CURRENT},
dated AS (SELECT claim_id, customer_id, claim_amount, {_DAY} AS d FROM current),
per_day AS (SELECT customer_id, d, count(*) AS n FROM dated
            WHERE customer_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
before AS (SELECT customer_id, d,
                  coalesce(sum(n) OVER (PARTITION BY customer_id ORDER BY d
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS past FROM per_day),
scored AS (SELECT x.claim_id, x.customer_id, CAST(coalesce(b.past, 0) AS BIGINT) AS past_claims,
                  CASE WHEN isnan(x.claim_amount) THEN NULL ELSE x.claim_amount END * 0.0005
                  + coalesce(b.past, 0) * 1.5 AS raw_score
           FROM dated x LEFT JOIN before b ON x.customer_id = b.customer_id AND x.d = b.d)
SELECT claim_id, customer_id, past_claims, round(raw_score, 2) AS risk_score,
       CASE WHEN raw_score > 10 THEN 'HIGH' WHEN raw_score IS NOT NULL THEN 'LOW' END
       AS risk_level
FROM scored"""


def customer_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current claims, valid total, open claims, home region, gender."""
    columns = ["claim_id", "customer_id", "claim_amount", "status"]
    return ops.customer_claim_summary(ops.current_state(_raw(spark, tables_dir), columns),
                                      load(spark, tables_dir, "policyholders"))


CUSTOMER_CLAIM_SUMMARY_SQL = f"""
WITH {_CURRENT},
per AS (SELECT customer_id, count(*) AS claims,
               coalesce(sum(CASE WHEN {_POSITIVE} THEN claim_amount END), 0.0) AS total_amount,
               count(*) FILTER (WHERE status IN ('Pending', 'Under Review')) AS open_claims
        FROM current WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT p.customer_id, p.claims, p.total_amount, p.open_claims, h.region AS home_region, h.gender
FROM per p LEFT JOIN policyholders h ON p.customer_id = h.customer_id"""


def claims_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids delivered more than once, with rows, extracts and exact copies."""
    return ops.duplicate_keys(_raw(spark, tables_dir))


CLAIMS_DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT claim_id, customer_id, policy_id, claim_date, claim_amount, insurance_type,
                  region, status, extract_date, updated_at, source_file, count(*) AS copies
           FROM claim_extracts WHERE claim_id IS NOT NULL GROUP BY ALL)
SELECT claim_id, sum(copies)::BIGINT AS row_count, count(DISTINCT extract_date) AS extract_count,
       (sum(copies) - count(*))::BIGINT AS exact_copies,
       min(extract_date) AS first_extract, max(extract_date) AS last_extract
FROM d GROUP BY claim_id HAVING sum(copies) > 1"""


def claims_state_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims per status as of each extract date."""
    return ops.state_by_day(_raw(spark, tables_dir))


CLAIMS_STATE_BY_DAY_SQL = f"""
WITH days AS (SELECT DISTINCT extract_date AS as_of FROM claim_extracts),
versions_as_of AS (
  SELECT d.as_of, c.claim_id, c.status,
         row_number() OVER (PARTITION BY d.as_of, c.claim_id ORDER BY {_VERSION_ORDER}) AS rn
  FROM days d JOIN claim_extracts c ON c.extract_date <= d.as_of AND c.claim_id IS NOT NULL)
SELECT as_of, status, count(*) AS claims FROM versions_as_of WHERE rn = 1 GROUP BY 1, 2"""


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per upper-cased region (exact when small)."""
    from claimsight.operators.sketches import approx_distinct_by
    t = _transformed(spark, tables_dir).where(F.col("region").isNotNull())
    return approx_distinct_by(t, "region", "customer_id", "customers")


APPROX_DISTINCT_CUSTOMERS_BY_REGION_SQL = f"""
SELECT upper(region) AS region, count(DISTINCT customer_id) AS customers
FROM claim_extracts WHERE {_POSITIVE} AND region IS NOT NULL GROUP BY 1"""


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per insurance type."""
    from claimsight.operators.sketches import approx_quantiles_by
    t = _transformed(spark, tables_dir).where(F.col("insurance_type").isNotNull())
    return approx_quantiles_by(t, "insurance_type", "claim_amount", "claims",
                               {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def stale_claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: versions delivered and those older than an earlier delivery."""
    return ops.stale_versions(_raw(spark, tables_dir))


STALE_CLAIM_VERSIONS_SQL = """
WITH r AS (SELECT extract_date, updated_at,
                  max(updated_at) OVER (PARTITION BY claim_id ORDER BY extract_date
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS seen
           FROM claim_extracts WHERE claim_id IS NOT NULL)
SELECT extract_date, count(*) AS versions,
       count(*) FILTER (WHERE updated_at < seen) AS stale_versions
FROM r GROUP BY 1"""


def claims_extract_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each extract delivered its claims."""
    return ops.extract_freshness(load(spark, tables_dir, "claim_extracts"))


CLAIMS_EXTRACT_FRESHNESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM claim_extracts),
t AS (
  SELECT extract_date, date_diff('microsecond', CAST(updated_at AS TIMESTAMP), CAST(extract_date AS TIMESTAMP)) / 3.6e9 AS hours,
         CASE WHEN claim_id IS NOT NULL AND extract_date = min(extract_date) OVER (PARTITION BY claim_id)
                   AND regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN date_diff('day', CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE), extract_date) END AS days
  FROM r)
SELECT extract_date, count(*) AS rows, quantile_cont(hours, 0.5) AS update_hours_p50,
       quantile_cont(hours, 0.95) AS update_hours_p95, max(hours) AS update_hours_max, count(days) AS new_rows,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS loss_days_p50,
       quantile_cont(CAST(days AS DOUBLE), 0.95) AS loss_days_p95, CAST(max(days) AS INTEGER) AS loss_days_max
FROM t GROUP BY extract_date"""


def claims_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How claims move from status to status, and how long each move takes."""
    return ops.status_transitions(load(spark, tables_dir, "claim_extracts"))


CLAIMS_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT claim_id, updated_at, extract_date, status FROM claim_extracts
           WHERE claim_id IS NOT NULL AND status IS NOT NULL),
s AS (SELECT *, lag(status) OVER w AS before FROM v WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at, extract_date, status)),
m AS (SELECT claim_id, status AS from_status, lead(status) OVER w AS to_status,
             date_diff('microsecond', updated_at, lead(updated_at) OVER w) / 8.64e10 AS days
      FROM s WHERE before IS NULL OR before <> status
      WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at, extract_date, status))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT claim_id) AS claims,
       avg(days) AS avg_days, quantile_cont(days, 0.5) AS p50_days
FROM m WHERE to_status IS NOT NULL GROUP BY 1, 2"""
