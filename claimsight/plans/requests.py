"""Scoring-request decoding job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.sources.requests import REQUEST_FIELDS, decode_requests
from claimsight.sources.tables import load


def request_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request once, decoded into twelve features or rejected with a reason."""
    requests = load(spark, tables_dir, "scoring_requests").dropDuplicates(["request_id"])
    return decode_requests(requests)


_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _ok(f: str) -> str:
    return (f"(json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR "
            f"(json_type(j, '$.{f}') = 'VARCHAR' AND "
            f"regexp_matches(json_extract_string(j, '$.{f}'), {_NUM})))")


REQUEST_DECODE_SQL = f"""
WITH r AS (SELECT DISTINCT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS j
           FROM scoring_requests),
p AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
             {", ".join(f"coalesce({_ok(f)}, false) AS ok_{f}" for f in REQUEST_FIELDS)}
      FROM r),
v AS (SELECT *, parsed AND {" AND ".join(f"ok_{f}" for f in REQUEST_FIELDS)} AS valid FROM p)
SELECT request_id, received_at, endpoint, valid,
       CASE WHEN NOT parsed THEN 'invalid_json' WHEN NOT valid THEN
         concat_ws(',', {", ".join(f"CASE WHEN NOT ok_{f} THEN '{f}' END" for f in REQUEST_FIELDS)})
       END AS reject_reason,
       {", ".join(f"CASE WHEN valid THEN CAST(json_extract_string(j, '$.{f}') AS DOUBLE) END AS {f}"
                  for f in REQUEST_FIELDS)}
FROM v"""
