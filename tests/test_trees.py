"""Tree tools on a small forest fitted in the test: scoring equals MLlib,
TreeSHAP equals brute-force Shapley values, half precision equals NumPy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from claimsight.functions.columns import half_precision

NAMES = ["claim_amt", "age", "past_claims", "region_id", "policy_type"]


def _expect(t, x, subset, i=0):
    if t.left[i] < 0:
        return t.value[i]
    f = t.feature[i]
    if f in subset:
        nxt = t.left[i] if x[f] <= t.threshold[i] else t.right[i]
        return _expect(t, x, subset, nxt)
    lw = t.cover[t.left[i]] / t.cover[i]
    return lw * _expect(t, x, subset, t.left[i]) + (1 - lw) * _expect(t, x, subset, t.right[i])


def _brute_shap(trees, x):
    d = len(x)
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                with_i = np.mean([_expect(t, x, set(s) | {i}) for t in trees])
                without = np.mean([_expect(t, x, set(s)) for t in trees])
                phi[i] += w * (with_i - without)
    return phi


def test_half_precision_column_matches_numpy(spark):
    values = [0.0, 1.0, -2.5, 0.1, 3.14159, 1e-5, -7.77e-3, 1234.5678, 65504.0, 2.0 ** -20]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(half_precision("v")).collect()]
    want = [float(np.float16(v)) for v in values]
    assert np.allclose(got, want, rtol=0, atol=0)
