"""Mixing sources to target weights.

Every document has a fixed hash. A source takes the documents whose hash lies below its
threshold, and thresholds are found from histograms: tokens are summed by source and hash
bucket, the bucket in which the source's budget runs out is cut into finer buckets, and so
on until it holds single hashes. No document is sorted, a larger budget takes a superset,
and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.graph import checkpointed

#: Bits of the hash that each histogram resolves; together they are the whole hash.
STEPS = (16, 16, 16, 15)
HASH_BITS = sum(STEPS)
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: list[float], limit: float) -> DataFrame:
    """``target`` for each row of ``(source, source_size)``.

    Sources in code point order, null last, get the weights in turn. Targets are in
    proportion to the weights and add up to all sizes, but stop at ``limit`` times the
    source's size; what a stopped source leaves goes to the others by weight. With sources
    ordered by limit over weight, the stopped ones come first, so running sums of this small
    table (one row per source) settle all of them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * limit))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(rest))
    stopped = F.col("most") <= F.col("weight") * F.col("level")
    # The first source that isn't stopped sees the level that all of them share.
    shared = F.max(F.when(~stopped, F.col("level"))).over(whole)
    return level.select("source", "source_size",
                        F.when(stopped, F.col("most")).otherwise(F.col("weight") * shared).alias("target"))


def mix_sources(docs: DataFrame, size, id: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), limit: float = 3.0,
                keep: list[str] | None = None) -> DataFrame:
    """How many times the mix takes each document.

    ``size`` is the column that measures a document. One row per input row:

    - ``row``: a struct of the ``keep`` columns (by default the id);
    - ``size``, ``source``, ``source_size`` and ``target``: the measure, and what the source
      holds and should give;
    - ``copies``: how often the mix takes the whole document, at most ``limit`` times;
    - ``part``: how much it takes of the document once more, 0 unless the source's budget
      ends there.

    A target above the source's size takes every document the whole number of times that
    fits, and once more those below the hash threshold. The document at the threshold gives
    the rest, so the source's total is its target rounded down. Rows that share this
    document's id share the rest by size, each share rounded down. Null sources are a source;
    documents of size 0 are taken as their hash says.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id)), 64 - HASH_BITS)
    measured = docs.select(F.struct(*(keep or [id])).alias("row"), F.col(source).alias("source"),
                           F.coalesce(size, F.lit(0)).cast("long").alias("size"), hashed.alias("hash"))
    rows = checkpointed(measured.select("source", "size", "hash"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, list(weights), limit)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    # budget: what is still to take below the threshold; low: the threshold found so far.
    state = checkpointed(targets.withColumn("full", full.cast("long")).select(
        "source", "source_size", "target", "full",
        F.greatest(F.col("target") - F.col("full") * F.col("source_size"), F.lit(0.0)).alias("budget"),
        F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("edge_size")))
    # One row per source: sent to every task, unless there are very many sources.
    spread = F.broadcast if state.count() <= BROADCAST_SOURCES else (lambda table: table)
    shift = HASH_BITS
    for k, bits in enumerate(STEPS):
        inside = rows.where("size > 0").select("source", "size", "hash")
        if k:
            edges = state.select(F.col("source").alias("of"), "low")
            inside = inside.join(spread(edges), (F.col("source").eqNullSafe(F.col("of")))
                                 & (F.shiftright("hash", shift) == F.shiftright("low", shift)))
        shift -= bits
        buckets = (inside.groupBy("source", F.shiftright("hash", shift).alias("bucket"))
                   .agg(F.sum("size").alias("tokens")))
        running = Window.partitionBy("source").orderBy("bucket")
        summed = buckets.withColumn("upto", F.sum("tokens").over(running))
        joined = summed.join(state.select(F.col("source").alias("of"), "budget"),
                             F.col("source").eqNullSafe(F.col("of")))
        # The boundary bucket is the first that the budget does not cover.
        edge = (joined.where("upto > budget").groupBy("source")
                .agg(F.min(F.struct("bucket", "tokens", "upto")).alias("edge")))
        found = edge.select(F.col("source").alias("of"), "edge")
        state = state.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
        before = F.col("edge.upto") - F.col("edge.tokens")
        state = checkpointed(state.select(
            "source", "source_size", "target", "full",
            F.when(F.col("edge").isNull(), F.col("budget")).otherwise(F.col("budget") - before).alias("budget"),
            F.when(F.col("edge").isNull(), F.col("low")).otherwise(F.shiftleft("edge.bucket", shift)).alias("low"),
            F.coalesce("edge.tokens", F.lit(0)).alias("edge_size")))
    # The last histogram holds single hashes: the one at the threshold gives what is left of the budget.
    final = state.select(F.col("source").alias("of"), "source_size", "target", "full", "low", "budget", "edge_size")
    rest = F.floor((F.col("budget") + 1e-6) * F.col("size") / F.col("edge_size"))
    return (measured.join(spread(final), F.col("source").eqNullSafe(F.col("of")))
            .select("row", "source", "size", "source_size", "target",
                    (F.col("full") + (F.col("hash") < F.col("low")).cast("long")).alias("copies"),
                    F.when((F.col("hash") == F.col("low")) & (F.col("edge_size") > 0), rest).otherwise(0).alias("part")))
