"""Decoding of raw scoring requests (JSON bodies) into model features.

Bodies are parsed JVM-side with ``from_json`` into text fields, so every
field can be checked without a Python round trip: a field passes when it is
a JSON number or a string holding a decimal number; missing, null and other
text fail. Other keys are ignored, and of a repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Request fields in model order.
REQUEST_FIELDS = ["age", "claim_amount", "policy_annual_premium", "months_as_customer",
                  "num_previous_claims", "police_report_filed", "witnesses", "injury_claim",
                  "vehicle_claim", "total_claim_amount", "insurance_type_encoded",
                  "region_encoded"]

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _field_ok(value: Column) -> Column:
    return value.isNotNull() & value.rlike(_NUMBER)


def parse_body(body: Column, fields=REQUEST_FIELDS) -> Column:
    """The body's fields as text; NULL unless it is one JSON object and nothing else.

    Parsed as the only item of a list, a body followed by other text is malformed.
    """
    item = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(item), {"allowSingleQuotes": "false"})
    return F.when((F.size(listed) == 1) & F.ltrim(body).startswith("{"), F.get(listed, F.lit(0)))


def decode_columns(parsed: Column, fields=REQUEST_FIELDS) -> list[Column]:
    """Columns: valid, reject_reason and one double per field (NULL unless valid)."""
    values = [parsed.getItem(f) for f in fields]
    oks = [_field_ok(v) for v in values]
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(f)) for f, ok in zip(fields, oks)]))
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    valid = parsed.isNotNull() & all_ok
    reason = (F.when(parsed.isNull(), F.lit("invalid_json"))
              .when(~valid, F.array_join(failed, ",")))
    feats = [F.when(valid, v.cast("double")).alias(f) for f, v in zip(fields, values)]
    return [F.coalesce(valid, F.lit(False)).alias("valid"), reason.alias("reject_reason"), *feats]


def decode_requests(requests: DataFrame, body: str = "body",
                    keep: tuple[str, ...] = ("request_id", "received_at", "endpoint")) -> DataFrame:
    """Requests with their decoded features; works on batches and streams."""
    # Parsed in a step of its own, so that the fields share one parse.
    parsed = requests.select(*keep, parse_body(F.col(body)).alias("parsed_body"))
    return parsed.select(*keep, *decode_columns(F.col("parsed_body")))
