"""Request decoding against SQL, plus hand-made odd bodies."""

from __future__ import annotations

import pytest

from claimsight.plans import requests as P
from claimsight.sources.requests import REQUEST_FIELDS, decode_requests
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(P.request_decode(spark, tables).collect(), duck(tables, P.REQUEST_DECODE_SQL))


def test_odd_bodies(spark):
    full = ", ".join(f'"{f}": 1' for f in REQUEST_FIELDS)
    # Bodies made up for the test: good, string numbers, a bad value, truncated, empty, array.
    bodies = [
        (1, "{" + full + ', "extra": "x"}'),
        (2, "{" + full.replace('"age": 1', '"age": "39.5"') + "}"),
        (3, "{" + full.replace('"age": 1', '"age": "n/a"').replace('"witnesses": 1', '"witnesses": null') + "}"),
        (4, "{" + full[:40]),
        (5, ""),
        (6, "[1, 2]"),
        (7, "{" + full.replace('"region_encoded": 1', '"region_encoded": true') + "}"),
        (8, "{" + full.replace('"', "'") + "}"),
        (9, "{" + full + "} and more"),
        (10, "{" + full + "}, {" + full + "}"),
        (11, "{" + full.replace('"age": 1', '"age": "12\\n"') + "}"),
        (12, "{" + full + ', "age": 50}'),
        (13, None),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r["request_id"]: r for r in decode_requests(df, keep=("request_id",)).collect()}
    assert got[1]["valid"] and got[1]["age"] == 1.0 and got[1]["reject_reason"] is None
    assert got[2]["valid"] and got[2]["age"] == 39.5
    assert not got[3]["valid"] and got[3]["reject_reason"] == "age,witnesses"
    assert got[3]["age"] is None and got[3]["claim_amount"] is None
    assert got[11]["reject_reason"] == "age" and got[12]["age"] == 50
    for i in (4, 5, 6, 8, 9, 10, 13):
        assert got[i]["reject_reason"] == "invalid_json" and not got[i]["valid"]
    assert got[7]["reject_reason"] == "region_encoded"
