"""Judging URLs by rules and by a character language-model ratio.

Rules allow or block a host, with its subdomains, and a path below it; the longest
rule that fits decides.  URLs without a rule go to two variable-order Markov models
of characters, one of accepted and one of rejected URLs.  A URL's score is the mean
over its characters of the log-probability ratio of the two, each read at the longest
context the models have seen; the threshold comes from URLs kept out of the counts.

The models read the whole URL after its scheme, query and fragment included, and URLs
without a scheme too.  Everything runs as joins and aggregates.  URLs that differ only in
their digits or in case look the same to the models, so each such shape is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelftrack.session import checkpoint_root
from shelftrack.tables import read_table

#: Words that mark a URL as an example of what to reject, in its host or one that its query names.
REJECTED_HOST_WORDS = ("adult", "ads", "bet", "bets", "casino", "escort", "pills", "poker", "porn",
                       "slots", "spam", "track", "tracker", "viagra", "xxx")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = ("accepted", "rejected")


def url_host(url: str | Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_shape(url: str | Column) -> Column:
    """What the models read: the URL without its scheme, in lower case, each digit as 0."""
    rest = F.regexp_replace(url, r"(?s)^.*?://", "")
    return F.regexp_replace(F.translate(rest, UPPER, LOWER), "[0-9]", "0")


def names_any(shape: Column, words: Iterable[str]) -> Column:
    """Whether a host in the URL, its own or one named after the path, has one of ``words`` between dots or dashes."""
    outside_path = F.regexp_replace(shape, r"^([^/?#]*)[^?#]*", "$1 ")
    hosts = F.regexp_extract_all(outside_path, F.lit(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+"), F.lit(0))
    return F.arrays_overlap(F.split(F.array_join(hosts, "."), r"[.\-]"), F.array(*map(F.lit, words)))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null.

    A rule is a host and a path in one string, such as ``example.org/news/``.
    """
    found = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        result = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, result) if found is None else found.when(fits, result)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _transitions(shapes: DataFrame, orders: Iterable[int]) -> DataFrame:
    """One row per character and context length: ``context`` before it and ``next``."""
    padded = F.concat(F.lit("^"), "shape", F.lit("$"))
    at = shapes.withColumn("padded", padded).withColumn(
        "at", F.explode(F.sequence(F.lit(2), F.length("padded"))))
    steps = F.array(*[F.when(F.col("at") > k, F.struct(
        F.lit(k).alias("k"), F.expr(f"substring(padded, at - {k}, {k})").alias("context"),
        F.expr("substring(padded, at, 1)").alias("next"))) for k in orders])
    return at.withColumn("step", F.explode(steps)).where("step is not null").select(
        *shapes.columns, "at", "step.*")


def fit_url_models(shapes: DataFrame, order: int = 4) -> DataFrame:
    """Log-probability ratio (rejected over accepted) of each seen ``context`` and ``next``.

    ``shapes`` has ``shape``, ``rejected`` and ``weight``.  Each order is smoothed
    with the one below it, in proportion to how many different characters followed the
    context (Witten-Bell), down to an even share of all characters.
    """
    counts = _transitions(shapes, range(order + 1)).groupBy("k", "context", "next").agg(
        F.sum(F.expr("if(rejected, 0, weight)")).alias("accepted"),
        F.sum(F.expr("if(rejected, weight, 0)")).alias("rejected")).checkpoint()
    totals = counts.groupBy("k", "context").agg(
        *[F.sum(c).alias(f"{c}_n") for c in CLASSES],
        *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in CLASSES])
    counts = counts.join(totals, ["k", "context"]).checkpoint()
    chances = [f"p_{c}" for c in CLASSES]
    models = below = None
    for k in range(order + 1):
        level = counts.where(F.col("k") == k).drop("k")
        if k:  # a longer context was only seen where the shorter one was
            level = level.withColumn("shorter", F.expr("substring(context, 2)")).join(
                below.withColumnRenamed("context", "shorter"), ["shorter", "next"])
        else:
            level = level.select("*", *[F.lit(1 / 64).alias(p) for p in chances])
        below = level.select("context", "next", *[
            F.when(F.col(f"{c}_n") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"p_{c}"))
                   / (F.col(f"{c}_n") + F.col(f"{c}_kinds"))).otherwise(F.col(f"p_{c}")).alias(f"p_{c}")
            for c in CLASSES]).checkpoint()
        models = below if models is None else models.union(below)
    return models.select("context", "next", F.log(F.col("p_rejected") / F.col("p_accepted")).alias("ratio"))


def score_shapes(shapes: DataFrame, models: DataFrame, order: int = 4) -> DataFrame:
    """``shape`` with the mean ratio over its characters, each at its longest seen context."""
    steps = _transitions(shapes.select("shape"), range(order, -1, -1))
    return (steps.join(models, ["context", "next"])
            .groupBy("shape", "at").agg(F.max_by("ratio", "k").alias("ratio"))
            .groupBy("shape").agg(F.avg("ratio").alias("score")))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (),
               rejected_words: Iterable[str] = REJECTED_HOST_WORDS, order: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score`` of every row.

    URLs that name a host with one of ``rejected_words`` between dots or dashes are the
    rejected examples, all others the accepted ones.  The threshold lies midway between
    the scores that 99 of 100 accepted examples stay under and 90 of 100 rejected ones
    reach, among shapes kept out of the counts if there are any.  Without rejected examples, without a
    URL, or without a threshold, the models allow.  Repeated rows are judged alike.
    """
    checkpoint_root(pages.sparkSession)
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                        url_shape("url").alias("shape"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    shapes = urls.where("shape != ''").groupBy("shape").agg(F.count("*").alias("weight")).withColumn(
        "rejected", names_any(F.col("shape"), rejected_words)).checkpoint()
    # A fifth is kept out of the counts, but never all examples of a kind.
    firsts = shapes.groupBy("rejected").agg(F.min(F.xxhash64("shape")).alias("first"))
    shapes = shapes.join(F.broadcast(firsts), "rejected").withColumn(
        "kept_out", (F.pmod(F.xxhash64("shape"), F.lit(5)) == 0) & (F.xxhash64("shape") != F.col("first"))).drop("first")
    kept_out = F.col("kept_out")
    scored = score_shapes(shapes, fit_url_models(shapes.where(~kept_out), order), order)
    scored = shapes.join(scored, "shape").checkpoint()
    def limit(rejected: bool, share: float) -> Column:
        examples = F.when(F.col("rejected") == rejected, F.col("score"))
        return F.coalesce(F.percentile_approx(F.when(kept_out, examples), share),
                          F.percentile_approx(examples, share))

    threshold = scored.agg(((limit(False, 0.99) + limit(True, 0.1)) / 2).alias("threshold"))
    blocked = scored.select("shape", "score").join(F.broadcast(threshold), how="left")
    judged = urls.join(blocked, "shape", "left")
    return judged.select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("score") > F.col("threshold"), "block"),
                   F.lit("allow")).alias("verdict"), "score")


#: Verdicts fixed for parts of the crawl, by host and path.
CRAWL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)
