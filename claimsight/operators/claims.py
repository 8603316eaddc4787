"""Claims transforms and analytics over the extract table.

Raw extracts carry one row per delivered claim version. Two derived views feed
everything else:

- the *transformed* claims: every row with a usable positive amount, region
  upper-cased, the date parsed, year, month and amount band added;
- the *current state*: one row per claim, its most recently updated version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.columns import (
    amount_category,
    nan_to_null,
    normalize_region,
    positive_amount,
    strict_date,
)
from claimsight.functions.ranking import exact_quantiles
from claimsight.session import checkpointed

RAW_COLUMNS = ["claim_id", "customer_id", "policy_id", "claim_date", "claim_amount",
               "insurance_type", "region", "status", "extract_date", "updated_at",
               "source_file"]

OPEN_STATUSES = ["Pending", "Under Review"]

# Order of claim versions: newest update, then latest extract. Remaining ties
# (same update time and extract, different content) prefer non-null values,
# column by column, so the choice never depends on delivery order.
VERSION_ORDER = ["updated_at", "extract_date", "customer_id", "policy_id", "claim_date",
                 "claim_amount", "insurance_type", "region", "status", "source_file"]


def keep_positive(df: DataFrame, amount: str = "claim_amount") -> DataFrame:
    """Rows whose amount is above zero; zero, negative, NULL and NaN are dropped."""
    return df.where(positive_amount(amount))


def conform(df: DataFrame, schema) -> DataFrame:
    """Selects, orders and casts columns to a target schema (absent columns are NULL)."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def transformed_columns(date_col: str = "claim_date") -> list:
    """Projection from raw claim columns to the transformed claims schema."""
    d = strict_date(date_col)
    return [
        F.col("claim_id"), F.col("customer_id"), F.col("policy_id"),
        d.alias("claim_date"), F.col("claim_amount"), F.col("insurance_type"),
        normalize_region("region").alias("region"), F.col("status"),
        F.year(d).alias("claim_year"), F.month(d).alias("claim_month"),
        amount_category("claim_amount").alias("amount_category"),
    ]


def transform_claims(raw: DataFrame) -> DataFrame:
    """The transformed claims table: one filter and one projection, no shuffle."""
    return keep_positive(raw).select(*transformed_columns())


def version(columns: list[str]) -> Column:
    """A claim version as a struct whose maximum is the newest version.

    It ends at the last of ``columns`` in the version order. Structs compare field by
    field, so leaving out the fields behind changes no value of those kept, and the scan
    and shuffle never see them.
    """
    last = max([VERSION_ORDER.index("extract_date")]
               + [VERSION_ORDER.index(c) for c in columns if c != "claim_id"])
    return F.struct(*VERSION_ORDER[:last + 1])


def current_state(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """One row per non-null claim_id: its version with the greatest updated_at,
    then the later extract_date.

    A late-delivered version with an older ``updated_at`` never wins, and the
    result does not depend on delivery order. Implemented as one aggregation
    (partial on the map side, then final per claim) taking the maximum of a
    struct ordered by (updated_at, extract_date, the remaining columns), so
    exact repeats collapse and any remaining tie is broken deterministically.
    Name the ``columns`` that are needed, claim_id among them, to read less.
    """
    latest = (raw.where(F.col("claim_id").isNotNull())
              .groupBy("claim_id").agg(F.max(version(columns)).alias("v")))
    return latest.select(*[F.col(c if c == "claim_id" else f"v.{c}").alias(c) for c in columns])


def region_totals(transformed: DataFrame) -> DataFrame:
    """Claim count and total amount per non-null region."""
    return (transformed.where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("total_amount")))


def share_by(df: DataFrame, key: str) -> DataFrame:
    """Row count and share of all rows per value of ``key`` (NULL is one group).

    The total is summed over the aggregated groups only, never over raw rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("claims"))
    total = F.sum("claims").over(Window.partitionBy())
    return counts.select(key, "claims", (F.col("claims") / total).alias("share"))


def value_counts(df: DataFrame, key: str, name: str = "claims") -> DataFrame:
    """Rows per value of ``key``, largest first."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), key)


def monthly_counts(transformed: DataFrame) -> DataFrame:
    """Claims per (year, month) of the claim date, with a 'YYYY-MM' label."""
    return (transformed.where(F.col("claim_year").isNotNull())
            .groupBy("claim_year", "claim_month")
            .agg(F.count(F.lit(1)).alias("claims"))
            .select("claim_year", "claim_month",
                    F.format_string("%04d-%02d", "claim_year", "claim_month").alias("period"),
                    "claims")
            .orderBy("claim_year", "claim_month"))


def preview(raw: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` transformed claims by claim_id (NULLs last), then updated_at,
    then extract_date, with their rank. Planned as a top-k, not a full sort."""
    order = [F.col("claim_id").asc_nulls_last(), F.col("updated_at").asc_nulls_last(),
             F.col("extract_date").asc_nulls_last()]
    top = keep_positive(raw).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *transformed_columns()).orderBy("rank")


def dashboard_kpis(transformed: DataFrame) -> DataFrame:
    """One row: claim count, total amount, mean amount, distinct regions."""
    return transformed.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("total_amount"),
        (F.sum("claim_amount") / F.count(F.lit(1))).alias("avg_amount"),
        F.countDistinct("region").alias("distinct_regions"),
    )


def region_type_rollup(transformed: DataFrame) -> DataFrame:
    """Counts and amounts per (region, type), per region, and overall.

    One ROLLUP aggregation; ``grouping_id`` tells subtotals from NULL keys.
    """
    rolled = (transformed.rollup("region", "insurance_type")
              .agg(F.count(F.lit(1)).alias("claims"),
                   F.sum("claim_amount").alias("total_amount"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "region")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "region", "insurance_type", "claims",
                         "total_amount")


def customer_claim_history(current: DataFrame, n: int = 5,
                           customers: DataFrame | None = None) -> DataFrame:
    """Each customer's ``n`` newest current claims, unreadable dates last,
    ties by claim_id; only the customers listed in ``customers`` (a frame with
    a customer_id column) when given.

    ``row_number() <= n`` lets Spark cut each partition to n rows per
    customer before the shuffle, so a customer holding a large share of all
    claims sends only n rows per map task.
    """
    d = strict_date("claim_date")
    w = Window.partitionBy("customer_id").orderBy(d.desc_nulls_last(), F.col("claim_id").asc())
    if customers is not None:
        current = current.join(customers.select("customer_id"), "customer_id", "left_semi")
    ranked = (current.where(F.col("customer_id").isNotNull())
              .select("customer_id", "claim_id", d.alias("claim_date"), "claim_amount", "status",
                      F.row_number().over(w).alias("rank")))
    return ranked.where(F.col("rank") <= n).select(
        "customer_id", "rank", "claim_id", "claim_date", "claim_amount", "status")


def earlier_claim_counts(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """For each current claim, how many of the customer's other current claims
    have a strictly earlier readable claim date (plus the ``carry`` columns).

    Claims are first counted per (customer, day), so the running sum works on
    at most one row per customer and calendar day however many claims a fleet
    customer files; the counts are joined back on (customer, day), which
    spreads even a fleet customer's claims over its days.
    """
    d = strict_date("claim_date")
    dated = current.select("claim_id", "customer_id", *carry, d.alias("day"))
    valid = dated.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    per_day = valid.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("customer_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = per_day.select("customer_id", "day",
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("past_claims"))
    return (dated.join(before, ["customer_id", "day"], "left")
            .select("claim_id", "customer_id", *carry,
                    F.coalesce("past_claims", F.lit(0)).cast("long").alias("past_claims")))


def rule_risk_score(df: DataFrame, amount: str = "claim_amount", past: str = "past_claims",
                    amount_weight: float = 0.0005, past_weight: float = 1.5,
                    threshold: float = 10.0) -> DataFrame:
    """Adds risk_score (2 places) and risk_level: HIGH above ``threshold``,
    judged on the unrounded score, else LOW; NULL with a NULL or NaN amount."""
    raw_score = nan_to_null(amount) * F.lit(amount_weight) + F.col(past) * F.lit(past_weight)
    return df.withColumn("risk_score", F.round(raw_score, 2)).withColumn(
        "risk_level",
        F.when(raw_score > threshold, "HIGH").when(raw_score.isNotNull(), "LOW"))


def claim_risk_scores(current: DataFrame) -> DataFrame:
    scored = rule_risk_score(earlier_claim_counts(current, carry=("claim_amount",)))
    return scored.select("claim_id", "customer_id", "past_claims", "risk_score", "risk_level")


def customer_claim_summary(current: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Per customer: current claims, valid total amount, open claims, plus the
    policyholder's home region and gender (NULL when unknown)."""
    per_customer = (current.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("claims"),
                         F.coalesce(F.sum(F.when(positive_amount(), F.col("claim_amount"))),
                                    F.lit(0.0)).alias("total_amount"),
                         F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("open_claims")))
    people = policyholders.select("customer_id", F.col("region").alias("home_region"), "gender")
    return per_customer.join(people, "customer_id", "left").select(
        "customer_id", "claims", "total_amount", "open_claims", "home_region", "gender")


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Claim ids delivered more than once: rows, extracts, exact copies, first
    and last extract.

    Exact copies come from a first aggregation over all eleven columns (Spark
    groups NULL with NULL and NaN with NaN), so each claim's distinct rows are
    counted without collecting them.
    """
    distinct_rows = (raw.where(F.col("claim_id").isNotNull())
                     .groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    per_claim = distinct_rows.groupBy("claim_id").agg(
        F.sum("copies").alias("row_count"),
        F.countDistinct("extract_date").alias("extract_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("extract_date").alias("first_extract"),
        F.max("extract_date").alias("last_extract"))
    return per_claim.where(F.col("row_count") > 1).select(
        "claim_id", "row_count", "extract_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
        "first_extract", "last_extract")


def state_by_day(raw: DataFrame) -> DataFrame:
    """Current claims per status as of every extract date.

    For each claim, the latest version as of each of its delivery days is a
    running maximum over its own few deliveries; that status holds until the
    claim's next delivery. Each such span becomes a +1 on its first day and a
    -1 on the next delivery day for its status; the daily sums of those
    changes, accumulated over days per status, give the counts. Extract days
    with no change for a status are filled from the calendar of extract days.
    No claim is ever expanded over days.
    """
    versions = (raw.where(F.col("claim_id").isNotNull())
                .groupBy("claim_id", "extract_date")
                .agg(F.max(version(["status"])).alias("best")))
    w = Window.partitionBy("claim_id").orderBy("extract_date")
    spans = versions.select(
        "claim_id", "extract_date",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0))["status"].alias("status"),
        F.lead("extract_date").over(w).alias("next_date"))
    changes = spans.select(
        F.explode(F.array(
            F.struct(F.col("extract_date").alias("day"), F.col("status"), F.lit(1).alias("delta")),
            F.struct(F.col("next_date").alias("day"), F.col("status"), F.lit(-1).alias("delta")),
        )).alias("c")).select("c.*").where(F.col("day").isNotNull())
    daily = changes.groupBy("day", "status").agg(F.sum("delta").alias("delta"))
    by_status = Window.partitionBy("status").orderBy("day")
    running = daily.select(
        "day", "status",
        F.sum("delta").over(by_status.rowsBetween(Window.unboundedPreceding, 0)).alias("claims"),
        F.lead("day").over(by_status).alias("until"),
        raw.agg(F.max("extract_date")).scalar().alias("last"))
    days = raw.select(F.col("extract_date").alias("as_of")).distinct()
    held = running.where(F.col("claims") > 0).select(
        "status", "claims",
        F.explode(F.sequence(F.col("day"),
                             F.coalesce(F.date_sub(F.col("until"), 1), F.col("last")))).alias("as_of"))
    return (held.join(days, "as_of", "left_semi")
            .select("as_of", "status", F.col("claims").cast("long").alias("claims")))


def stale_versions(raw: DataFrame) -> DataFrame:
    """Per extract_date: delivered versions (rows with a claim_id), and those
    with an updated_at older than a version of the same claim delivered in an
    earlier extract: late rows a current-state merge must not let win.

    Rows are first counted per (claim, extract, update time), so repeated
    copies of one version collapse before the per-claim window, which then
    holds one claim's distinct deliveries ordered by extract day.
    """
    per = (raw.where(F.col("claim_id").isNotNull())
           .groupBy("claim_id", "extract_date", "updated_at")
           .agg(F.count(F.lit(1)).alias("n")))
    earlier = (Window.partitionBy("claim_id").orderBy(F.unix_date("extract_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    flagged = per.select("extract_date", "n",
                         (F.col("updated_at") < F.max("updated_at").over(earlier)).alias("stale"))
    return flagged.groupBy("extract_date").agg(
        F.sum("n").alias("versions"),
        F.sum(F.when(F.col("stale"), F.col("n")).otherwise(0)).cast("long").alias("stale_versions"))


def extract_freshness(raw: DataFrame) -> DataFrame:
    """Per extract: hours from update to delivery, and days from loss to the first delivery of a claim.

    Delivery is the extract day at 00:00 UTC; exact repeats count once. Days from
    loss cover claims that no earlier extract held, with a readable claim date.
    """
    rows = raw.distinct()
    first = rows.where("claim_id is not null").groupBy("claim_id").agg(F.min("extract_date").alias("first_extract"))
    delivered = F.unix_date("extract_date") * F.lit(86_400_000_000)
    timed = checkpointed(rows.join(first, "claim_id", "left").select(
        "extract_date", ((delivered - F.unix_micros("updated_at")) / 3.6e9).alias("hours"),
        F.when(F.col("extract_date") == F.col("first_extract"),
               F.date_diff("extract_date", strict_date("claim_date"))).alias("days")))
    totals = timed.groupBy("extract_date").agg(
        F.count("*").alias("rows"), F.max("hours").alias("update_hours_max"),
        F.count("days").alias("new_rows"), F.max("days").alias("loss_days_max"))
    hours = exact_quantiles(timed, ["extract_date"], "hours", {"update_hours_p50": 0.5, "update_hours_p95": 0.95})
    days = exact_quantiles(timed, ["extract_date"], "days", {"loss_days_p50": 0.5, "loss_days_p95": 0.95})
    return totals.join(hours, "extract_date", "left").join(days, "extract_date", "left").select(
        "extract_date", "rows", "update_hours_p50", "update_hours_p95", "update_hours_max",
        "new_rows", "loss_days_p50", "loss_days_p95", "loss_days_max")


def status_transitions(raw: DataFrame) -> DataFrame:
    """Moves of claims from one status to the next, with how long they took.

    A claim's versions in order of update form stays of equal status; a move lasts
    from the start of a stay to the start of the next.
    """
    versions = (raw.where("claim_id is not null and status is not null")
                .select("claim_id", "updated_at", "extract_date", "status").distinct())
    order = Window.partitionBy("claim_id").orderBy("updated_at", "extract_date", "status")
    starts = versions.withColumn("before", F.lag("status").over(order)).where("before is null or before <> status")
    moves = checkpointed(starts.select(
        "claim_id", F.col("status").alias("from_status"), F.lead("status").over(order).alias("to_status"),
        ((F.unix_micros(F.lead("updated_at").over(order)) - F.unix_micros("updated_at")) / 8.64e10).alias("days")
    ).where("to_status is not null"))
    pair = ["from_status", "to_status"]
    # Counted per claim first, so that the distinct claims need no set.
    totals = (moves.groupBy(*pair, "claim_id").agg(F.count("*").alias("n"), F.sum("days").alias("days"))
              .groupBy(*pair).agg(F.sum("n").alias("moves"), F.count("*").alias("claims"),
                                  (F.sum("days") / F.sum("n")).alias("avg_days")))
    return totals.join(exact_quantiles(moves, pair, "days", {"p50_days": 0.5}), pair).select(
        *pair, "moves", "claims", "avg_days", "p50_days")
