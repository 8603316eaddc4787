"""Daily load figures against SQL, declared rule suites against one SQL
statement per rule, and reruns of the load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimsight.plans import quality as Q
from claimsight.session import state_dir
from claimsight.sources.tables import CLAIMS_TRANSFORMED, load
from tests.conftest import assert_same_rows, duck

_DAY = ("CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN try_strptime(claim_date, '%Y-%m-%d') END")
RAW = (f"(SELECT * REPLACE ({_DAY} AS claim_date, CASE WHEN isnan(claim_amount) THEN NULL "
       "ELSE claim_amount END AS claim_amount) FROM claim_extracts)")
MODEL = ("(SELECT claim_id, upper(region) AS region, claim_amount, year(d) AS claim_year, "
         "month(d) AS claim_month, CASE WHEN claim_amount < 1000 THEN 'Low' "
         "WHEN claim_amount < 10000 THEN 'Medium' ELSE 'High' END AS amount_category "
         f"FROM (SELECT *, {_DAY} AS d FROM claim_extracts "
         "WHERE claim_amount > 0 AND NOT isnan(claim_amount)))")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_etl_run_matches_sql_and_reruns(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = duck(tables, Q.CLAIMS_ETL_RUN_SQL)
    assert_same_rows(Q.claims_etl_run(spark, tables).collect(), want)
    assert_same_rows(Q.claims_etl_run(spark, tables).collect(), want)


def _rule_sql(rule) -> str:
    source = MODEL if rule["suite"] == "model" else RAW
    c = rule["column_name"]
    if rule["rule_type"] == "not_null":
        return f"SELECT count(*) FROM {source} WHERE {c} IS NULL"
    if rule["rule_type"] == "between":
        return (f"SELECT count(*) FROM {source} WHERE {c} IS NOT NULL AND "
                f"NOT ({c} BETWEEN {rule['min_value']} AND {rule['max_value']})")
    if rule["rule_type"] == "in_set":
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in rule["value_set"])
        return f"SELECT count(*) FROM {source} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"
    return (f"SELECT count(*) FROM (SELECT {c} FROM {source} WHERE {c} IS NOT NULL "
            f"GROUP BY {c} HAVING count(*) > 1)")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_suites(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["rule_id"]: r for r in Q.claims_validation_suites(spark, tables).collect()}
    rules = spark.read.parquet(f"{tables}/quality_rules.parquet").collect()
    assert len(got) == len(rules)
    for rule in rules:
        want = duck(tables, _rule_sql(rule))[0][0]
        assert got[rule["rule_id"]]["failed_count"] == want, rule
        assert got[rule["rule_id"]]["success"] == (want == 0)


def test_ingest_reruns_and_quarantine(spark, data_root):
    tables = f"{data_root}/odd"
    first = Q.claims_extract_ingest(spark, tables).count()
    again = Q.claims_extract_ingest(spark, tables).count()
    assert first == again
    quarantined = Q.read_quarantine(spark, state_dir(spark, "claims_ingest", tables))
    total = duck(tables, "SELECT count(*) FROM claim_extracts")[0][0]
    assert first + quarantined.count() == total
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"bad_claim_date"}


def test_corrected_extract_replaces_its_quarantined_rows(spark, data_root, tmp_path):
    rows = load(spark, f"{data_root}/sf0.001", "claim_extracts").limit(6).withColumn("extract_date", F.lit("2024-07-01").cast("date"))
    path = str(tmp_path / "ingest")
    Q.ingest_extracts(rows.withColumn("claim_date", F.lit("unknown")), path)
    assert (Q.read_ingested(spark, path).count(), Q.read_quarantine(spark, path).count()) == (0, 6)
    Q.ingest_extracts(rows.withColumn("claim_date", F.lit("2024-02-29")), path)
    assert (Q.read_ingested(spark, path).count(), Q.read_quarantine(spark, path).count()) == (6, 0)


def test_no_declared_rules(spark, data_root):
    tables = f"{data_root}/sf0.001"
    none = load(spark, tables, "quality_rules").limit(0)
    assert Q.evaluate_rule_suites(none, load(spark, tables, "claim_extracts")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_of_the_named_table(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = duck(tables, Q.CLAIMS_LOAD_RECONCILIATION_SQL)
    assert_same_rows(Q.claims_load_reconciliation(spark, tables).collect(), want)
    assert_same_rows(Q.claims_load_reconciliation(spark, tables).collect(), want)
    stored = spark.table(Q.claims_table(tables))
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in CLAIMS_TRANSFORMED]
