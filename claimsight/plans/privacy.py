"""Privacy jobs: anonymized claims extract and pseudonymized policyholders.

The salt comes from the caller or from the session setting
``claimsight.privacy.salt``; a job without either stops. It is never written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimsight.operators import claims as claim_ops
from claimsight.operators import privacy as priv
from claimsight.session import scratch_dir
from claimsight.sources.files import read_csv, write_csv
from claimsight.sources.tables import load

SALT_SETTING = "claimsight.privacy.salt"

ANONYMIZED_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("claim_amount_noised", T.DoubleType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ip_address_hash", T.StringType()),
])


def session_salt(spark: SparkSession, salt: str | None = None) -> str:
    found = salt or spark.conf.get(SALT_SETTING, None)
    if not found:
        raise ValueError(f"no salt: pass one or set {SALT_SETTING}")
    return found


def anonymized_claims(spark: SparkSession, tables_dir: str, salt: str | None = None,
                      epsilon: float = 1.0, sensitivity: float = 1.0,
                      out_path: str | None = None) -> DataFrame:
    """Write the anonymized current claims as a headed CSV folder and read it back."""
    current = claim_ops.current_state(load(spark, tables_dir, "claim_extracts"))
    anon = priv.anonymize_claims(current, load(spark, tables_dir, "policyholders"),
                                 session_salt(spark, salt), epsilon, sensitivity)
    path = out_path or scratch_dir(spark, "anonymized_claims")
    write_csv(anon, path)
    return read_csv(spark, path, ANONYMIZED_SCHEMA)


def policyholder_pseudonyms(spark: SparkSession, tables_dir: str,
                            salt: str | None = None) -> DataFrame:
    """Policyholders without names and emails, IP replaced by a salted hash."""
    return priv.pseudonymize_policyholders(load(spark, tables_dir, "policyholders"),
                                           session_salt(spark, salt))
