"""URL filters: rules for known hosts, and trust that spreads over links for the rest.

Pages that a rule allows or blocks make their hosts seeds. Trust flows from allowed seeds
along links between hosts, distrust from blocked seeds against them (who links to a blocked
host shares its blame). Both are personalised PageRanks, summed as the series of what
arrives after each further step, until no further step can change a host's verdict; a host
where distrust outweighs trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.graph import checkpointed

#: Share of a host's score that its links pass on.
DAMPING = 0.85
#: What can still arrive at a host counts as nothing below this share of its score.
PRECISION = 1e-9

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s<>]+)"""


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) for this host or a parent domain whose path begins the page's; else null."""
    found = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def spread(seeds: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """``(host, good, bad)``: personalised PageRanks of the ``seeds``, which have the same columns.

    ``links`` has ``source``, ``target``, ``good_share`` and ``bad_share``, the parts of the
    source's scores that go to the target. The series ends when a step reaches no new host and
    all that is still to come cannot move a host's share of ``bad`` across the threshold. Each
    step works on hosts, not pages, and its table is checkpointed.
    """
    step = scores = checkpointed(seeds.select("host", *((F.col(x) * (1 - DAMPING)).alias(x) for x in ("good", "bad"))))
    while True:
        step = checkpointed(step.join(links, F.col("host") == F.col("source")).groupBy(F.col("target").alias("host"))
                            .agg(*((F.sum(F.col(x) * F.col(f"{x}_share")) * DAMPING).alias(x) for x in ("good", "bad"))))
        # Each later step moves at most DAMPING of the one before.
        good_rest, bad_rest = ((x or 0.0) * DAMPING / (1 - DAMPING) for x in step.agg(F.sum("good"), F.sum("bad")).first())
        none = F.lit(0.0)
        scores = checkpointed(
            scores.select("host", "good", "bad", none.alias("more_good"), none.alias("more_bad"))
            .union(step.select("host", none, none, "good", "bad")).groupBy("host")
            .agg(*(F.sum(x).alias(x) for x in ("good", "bad", "more_good", "more_bad")))
            .select("host", (F.col("good") + F.col("more_good")).alias("good"), (F.col("bad") + F.col("more_bad")).alias("bad"),
                    (((F.col("good") == 0) & (F.col("more_good") > 0)) | ((F.col("bad") == 0) & (F.col("more_bad") > 0)))
                    .alias("reached")))
        excess = (1 - threshold) * F.col("bad") - threshold * F.col("good")
        rest = F.when(excess > 0, threshold * good_rest).otherwise((1 - threshold) * bad_rest)
        both = (F.col("good") > 0) & (F.col("bad") > 0)  # with one of them alone, the other stays zero
        open_ = both & (rest >= F.abs(excess)) & (rest > PRECISION * (F.col("good") + F.col("bad")))
        if scores.where(F.col("reached") | open_).isEmpty():
            return scores.drop("reached")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html",
               keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits decides. For
    other pages the host does: it is blocked if distrust is more than ``threshold`` of its
    trust and distrust together, and allowed otherwise, so also if no link reaches it. One
    row per input row: ``row`` (a struct of the ``keep`` columns, by default all), ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``. Null urls and urls without
    ``://`` have an empty host and path; null html has no links.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    judged = (pages.select(F.struct(*(keep or ["*"])).alias("row"), host.alias("host"), path.alias("path"))
              .withColumn("rule", rule))
    judged = judged.withColumn("given", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))

    links = (pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(
                 html, F.lit(_LINK), 1))).alias("target"))
             .select("source", _lower(F.col("target")).alias("target"))
             .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("n")))
    links = checkpointed(links)

    def shares(source: str, target: str, *share: Column) -> DataFrame:
        sums = links.groupBy(F.col(source).alias("of")).agg(F.sum("n").alias("all"))
        return links.join(sums, F.col(source) == F.col("of")).select(
            F.col(source).alias("source"), F.col(target).alias("target"), *share)

    share, none = F.col("n") / F.col("all"), F.lit(0.0)
    both_ways = checkpointed(shares("source", "target", share.alias("good_share"), none.alias("bad_share"))
                             .union(shares("target", "source", none, share)))
    seeds = judged.where("given is not null").groupBy("host").agg(
        F.count_if(F.col("given") == "allow").cast("double").alias("good"),
        F.count_if(F.col("given") == "block").cast("double").alias("bad"))
    blocked = checkpointed(spread(seeds, both_ways, threshold).where(
        F.col("bad") > threshold * (F.col("good") + F.col("bad"))).select(F.col("host").alias("bad_host")))
    spread_verdict = F.when(F.col("bad_host").isNull(), "allow").otherwise("block")
    return (judged.join(blocked, F.col("host") == F.col("bad_host"), "left")
            .select("row", "host", "path", "rule", F.coalesce("given", spread_verdict).alias("verdict")))
