"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domains of the claims columns, as the load rules check them (case-sensitive).
CLAIM_STATUSES = ["Approved", "Denied", "Pending", "Under Review", "Settled"]
INSURANCE_TYPES = ["Auto", "Health", "Home", "Life", "Travel"]

# Amount band edges: Low below 1,000, Medium below 10,000, else High.
LOW_BAND_LIMIT = 1000.0
MEDIUM_BAND_LIMIT = 10000.0

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Date from exact ``YYYY-MM-DD`` text naming a real day, else NULL.

    Padded text, other separators and impossible days such as 2023-02-30 give
    NULL instead of raising, so one bad row never fails a daily load.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: Spark orders NaN above every number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def positive_amount(c: Column | str = "claim_amount") -> Column:
    """Predicate for a usable claim amount: above zero, not NULL, not NaN."""
    return nan_to_null(c) > 0


def normalize_region(c: Column | str = "region") -> Column:
    """Upper-cased region with Unicode case rules and no trimming."""
    return F.upper(_col(c))


def amount_category(c: Column | str = "claim_amount") -> Column:
    """'Low' below 1,000, 'Medium' below 10,000, else 'High' (edges go up)."""
    c = _col(c)
    return (F.when(c < LOW_BAND_LIMIT, "Low")
            .when(c < MEDIUM_BAND_LIMIT, "Medium")
            .when(c.isNotNull(), "High"))


def in_domain(c: Column | str, values: list[str]) -> Column:
    """Case-sensitive membership; NULL for a NULL input (so NULLs pass rules)."""
    return _col(c).isin(list(values))


def keyed_uniform(key: Column | str, tag: str, seed: int = 42) -> Column:
    """Deterministic U(0, 1) draw for a row key.

    The first 32 bits of ``md5("seed:tag:key")`` mapped to ``(h + 0.5) / 2^32``.
    The draw depends only on the key, the tag and the seed, so it is the same
    under any partitioning and on task retries.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def standard_normal(key: Column | str, tag: str, seed: int = 42) -> Column:
    """N(0, 1) draw by Box-Muller over two keyed uniforms."""
    u1 = keyed_uniform(key, tag + ":n1", seed)
    u2 = keyed_uniform(key, tag + ":n2", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def poisson(key: Column | str, tag: str, lam: float, seed: int = 42) -> Column:
    """Poisson(lam) draw by inverse CDF: the number of CDF steps below the uniform."""
    u = keyed_uniform(key, tag, seed)
    k, cdf, term, steps = 0, math.exp(-lam), math.exp(-lam), []
    while cdf < 1.0 - 1e-15 and (k < lam or term > 1e-18):
        steps.append(F.when(u > F.lit(cdf), 1).otherwise(0))
        k += 1
        term *= lam / k
        cdf += term
    total = F.lit(0)
    for s in steps:
        total = total + s
    return total.cast("int")


def uniform_int(key: Column | str, tag: str, lo: int, hi: int, seed: int = 42) -> Column:
    """Uniform integer in [lo, hi]."""
    u = keyed_uniform(key, tag, seed)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


def uniform_choice(key: Column | str, tag: str, values: list[str], seed: int = 42) -> Column:
    """Uniform pick from a fixed list of values."""
    idx = F.floor(keyed_uniform(key, tag, seed) * F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def laplace_noise(key: Column | str, tag: str, scale: float, seed: int | None = None) -> Column:
    """Laplace(0, scale) draw by inverse CDF.

    With a seed the draw is keyed (reproducible); without one it uses Spark's
    ``rand``, which is what a published extract should use.
    """
    if seed is None:
        u = F.rand()
        u = F.when(u == 0, F.lit(0.5)).otherwise(u)
    else:
        u = keyed_uniform(key, tag, seed)
    d = u - F.lit(0.5)
    return F.lit(-float(scale)) * F.signum(d) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(d))


def salted_sha256(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text followed by the salt; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.sha2(F.concat(c, F.lit(salt)), 256))


def fingerprint(c: Column | str, digits: int = 10) -> Column:
    """First hex digits of the unsalted SHA-256 of the text."""
    return F.substring(F.sha2(_col(c), 256), 1, digits)


def half_precision(c: Column | str) -> Column:
    """Round a double to the nearest IEEE half-precision value (ties to even).

    Uses the spacing ``2^(max(floor(log2|x|), -14) - 10)`` of the binary16
    grid; zero stays zero. Values beyond 65,504 are outside binary16's range.
    """
    c = _col(c)
    exponent = F.greatest(F.floor(F.log2(F.abs(c))), F.lit(-14))
    spacing = F.pow(F.lit(2.0), exponent - F.lit(10))
    return F.when(c == 0, F.lit(0.0)).otherwise(F.rint(c / spacing) * spacing)


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(num, den), F.lit(default))
