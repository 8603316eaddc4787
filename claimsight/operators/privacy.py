"""Privacy transforms: dropping identifiers, salted pseudonyms, Laplace noise.

The salt and the noise seed are arguments, never constants of the code and
never written with the output. Noise is a keyed draw (claim key, seed), so a
retried task writes the same noise it wrote the first time; without a known
seed the draw is unpredictable to anyone reading the output.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import laplace_noise, nan_to_null, salted_sha256

DIRECT_IDENTIFIERS = ["full_name", "customer_name", "email"]


def drop_identifiers(df: DataFrame, cols=DIRECT_IDENTIFIERS) -> DataFrame:
    """Drop direct identifiers; absent columns are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def pseudonymize(df: DataFrame, col: str, salt: str) -> DataFrame:
    """Replace ``col`` by ``<col>_hash``: hex SHA-256 of the value then the salt."""
    if not salt:
        raise ValueError("a non-empty salt is required")
    return df.withColumn(f"{col}_hash", salted_sha256(col, salt)).drop(col)


def add_laplace_noise(df: DataFrame, col: str, key: str, epsilon: float = 1.0,
                      sensitivity: float = 1.0, seed: int | None = None,
                      out: str | None = None) -> DataFrame:
    """Add Laplace(0, sensitivity / epsilon) noise to ``col`` (NULL and NaN stay NULL).

    No clipping and no rounding. ``seed`` makes the draw reproducible; leave it
    unset for a published extract and a fresh secret seed is drawn.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    seed = secrets.randbits(62) if seed is None else seed
    noise = laplace_noise(F.col(key), "laplace", sensitivity / epsilon, seed)
    return df.withColumn(out or col, nan_to_null(col) + noise)


def anonymize_claims(current: DataFrame, policyholders: DataFrame, salt: str,
                     epsilon: float = 1.0, sensitivity: float = 1.0,
                     seed: int | None = None) -> DataFrame:
    """Publishable claims: one row per claim with noised amount, type, region and
    the salted hash of the customer's IP address (NULL when unknown)."""
    ips = policyholders.select("customer_id", "ip_address")
    joined = current.select("claim_id", "customer_id", "claim_amount", "insurance_type",
                            "region").join(ips, "customer_id", "left")
    noised = add_laplace_noise(joined, "claim_amount", "claim_id", epsilon, sensitivity, seed,
                               out="claim_amount_noised")
    return pseudonymize(noised, "ip_address", salt).select(
        "claim_id", "claim_amount_noised", "insurance_type", "region", "ip_address_hash")


def anonymize(df: DataFrame, salt: str, epsilon: float = 1.0, key: str | None = None,
              ip_col: str = "ip_address", amount_col: str = "claim_amount",
              sensitivity: float = 1.0, seed: int | None = None) -> DataFrame:
    """Personal-data table made publishable: direct identifiers dropped, the IP
    address replaced by its salted hash, the amount blurred with Laplace noise.

    The noise is keyed by ``key`` when given (reproducible per row with a seed),
    else by a row id that a retried task assigns again in the same way, so
    identical rows still get independent noise."""
    out = drop_identifiers(df)
    draw_key = key or "_noise_key"
    if key is None:
        out = out.withColumn(draw_key, F.monotonically_increasing_id())
    out = add_laplace_noise(out, amount_col, draw_key, epsilon, sensitivity, seed)
    out = pseudonymize(out, ip_col, salt)
    return out.drop("_noise_key") if key is None else out


def pseudonymize_policyholders(people: DataFrame, salt: str) -> DataFrame:
    """Personal-data table without names and emails, IP replaced by its salted hash."""
    kept = drop_identifiers(people)
    return pseudonymize(kept, "ip_address", salt).select(
        "customer_id", "gender", "birth_date", "region", "created_at", "ip_address_hash")
