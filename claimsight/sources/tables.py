"""Declared schemas and loading of the project's tables.

Each table is stored as Parquet under a tables folder, one ``<name>.parquet``
path per table. Jobs read with the schema declared here rather than trusting
what a file says about itself, so a drifting producer fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLAIM_EXTRACTS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("claim_date", T.StringType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

#: The transformed claims table that the daily load stores.
CLAIMS_TRANSFORMED = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("claim_date", T.DateType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("claim_year", T.IntegerType()),
    T.StructField("claim_month", T.IntegerType()),
    T.StructField("amount_category", T.StringType()),
])

POLICYHOLDERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FRAUD_TRAINING = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("months_as_customer", T.IntegerType()),
    T.StructField("policy_annual_premium", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("num_previous_claims", T.IntegerType()),
    T.StructField("police_report_filed", T.IntegerType()),
    T.StructField("witnesses", T.IntegerType()),
    T.StructField("injury_claim", T.DoubleType()),
    T.StructField("vehicle_claim", T.DoubleType()),
    T.StructField("total_claim_amount", T.DoubleType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("fraud_reported", T.IntegerType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])

MODEL_STATUS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("loaded", T.IntegerType()),
])

MEMORY_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("created_at", T.TimestampType()),
])

MEMORY_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

QUALITY_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("suite", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("value_set", T.ArrayType(T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "claim_extracts": CLAIM_EXTRACTS,
    "policyholders": POLICYHOLDERS,
    "fraud_training": FRAUD_TRAINING,
    "model_scores": MODEL_SCORES,
    "scoring_requests": SCORING_REQUESTS,
    "request_log": REQUEST_LOG,
    "model_status": MODEL_STATUS,
    "memory_entries": MEMORY_ENTRIES,
    "memory_queries": MEMORY_QUERIES,
    "quality_rules": QUALITY_RULES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream(spark: SparkSession, tables_dir: str, name: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of arriving files, with its declared schema.

    A folder of files is read as it is; a single ``<name>.parquet`` file is
    picked out of its parent folder with a glob filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir.rstrip("/"))
