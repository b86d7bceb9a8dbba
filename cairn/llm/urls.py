"""URL filter: host and path rules, and two character models for all other URLs.

URLs that a rule allows or blocks are the examples. For each of the two kinds the
counts of every character after each of its contexts, up to ``ORDER`` characters long,
are summed over all examples. A character's probability mixes the orders: the longer
context counts for as much as it has been seen, the rest is left to the shorter one.
The difference of both log-likelihoods per character, against a threshold set on
examples that the counts leave out, decides.

Counts are exact and kept in tables, so the models grow with the examples. A context of
``ORDER`` bytes and the next one make a gram, which fits into an integer; shorter contexts
are its last bytes. Each distinct gram is rated once, and a URL's score is the mean over its
grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload

#: (verdict, host and path) of each rule.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Longest context in characters, and the weight of the next shorter context.
ORDER, WEIGHT = 5, 2.0
#: Ratings are summed as whole numbers of this fraction, so that their order does not matter.
UNIT = 2.0 ** -40
#: One in so many examples sets the threshold instead of the counts.
CALIBRATION = 5
#: Score bins per unit, and the largest score told apart.
BINS, LARGEST = 100, 10


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``verdict`` and ``rule`` of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_grams(url: Column) -> Column:
    """Each character of a URL with the ``ORDER`` before it, as an integer with the character in its last byte.

    Start and end of a URL count as characters."""

    @F.arrow_udf("array<bigint>")
    def grams(urls: pa.Array) -> pa.Array:
        found = []
        for url in urls.to_pylist():
            data = np.frombuffer(b"\0" * ORDER + url.encode() + b"\1", np.uint8).astype(np.int64)
            size = len(data) - ORDER
            found.append(sum(data[i:i + size] << 8 * (ORDER - i) for i in range(ORDER + 1)))
        return pa.array(found, pa.list_(pa.int64()))

    return grams(url)


def rate_grams(counts: DataFrame) -> DataFrame:
    """``gram`` and ``rating``, its log-likelihood in allowed URLs less that in blocked ones, in units of ``UNIT``.

    ``counts`` has every gram to be rated with its number in ``blocked`` and ``allowed`` examples."""
    kinds = ("blocked", "allowed")
    rated = counts.select("gram", *(F.lit(1 / 256).alias(f"{k}_likely") for k in kinds))
    for order in range(ORDER + 1):
        end = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        seen = counts.groupBy(end.alias("end")).agg(*(F.sum(k).alias(k) for k in kinds)).withColumn("context", F.shiftright("end", 8))
        contexts = seen.groupBy("context").agg(*(F.sum(k).alias(f"{k}_context") for k in kinds))
        seen = seen.join(F.broadcast(contexts) if order < 3 else contexts.hint("merge"), "context").drop("context")
        # Short ends are few and each is shared by many grams.
        joined = rated.withColumn("end", end).join(F.broadcast(seen) if order < 2 else seen.hint("merge"), "end")
        rated = joined.select("gram", *(((F.col(k) + WEIGHT * F.col(f"{k}_likely")) / (F.col(f"{k}_context") + WEIGHT)).alias(f"{k}_likely") for k in kinds))
    return rated.select("gram", F.round((F.log("allowed_likely") - F.log("blocked_likely")) / UNIT).cast("long").alias("rating"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``urls`` with the ``score`` of each: its log-likelihood per character as an allowed URL, less that as a blocked one.

    Reads distinct rows of ``url``; ``n``, how often it occurs; ``allowed``, NULL if no rule
    decides; and ``aside``, true for examples that the counts leave out.

    Joins are merges by hint: Spark takes a URL's grams to be no larger than the compressed
    file of URLs they come from, and would send them all through the driver."""
    spark = urls.sparkSession
    urls = write_and_reload(urls.withColumn("id", F.monotonically_increasing_id()), new_location(spark, "urls"))
    grams = urls.select("id", "n", "allowed", "aside", F.explode(url_grams(F.col("url"))).alias("gram"))
    count = lambda kind: F.sum(F.when((F.col("allowed") == kind) & ~F.col("aside"), F.col("n")).otherwise(0))
    counts = write_and_reload(grams.groupBy("gram").agg(count(False).alias("blocked"), count(True).alias("allowed")), new_location(spark, "grams"))
    ratings = write_and_reload(rate_grams(counts), new_location(spark, "ratings"))
    scores = grams.select("id", "gram").join(ratings.hint("merge"), "gram").groupBy("id").agg((F.sum("rating") * UNIT / F.count("*")).alias("score"))
    return write_and_reload(urls.join(scores.hint("merge"), "id").drop("id"), new_location(spark, "scores"))


def fit_threshold(scored: DataFrame) -> float:
    """The score that best parts held-out examples, given as (allowed, score, n); 0 if a kind is missing.

    It makes the sum of both error rates smallest; of equally good ones the middle is taken."""
    binned = F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col("score"))) * BINS).cast("int")
    tally = np.zeros((2, 2 * LARGEST * BINS + 1))
    for row in scored.groupBy("allowed", binned.alias("bin")).agg(F.sum("n").alias("seen")).collect():
        tally[int(row["allowed"]), row["bin"] + LARGEST * BINS] = row["seen"]
    if not tally.sum(axis=1).all():
        return 0.0
    shares = np.cumsum(tally / tally.sum(axis=1, keepdims=True), axis=1)
    errors = shares[1] + 1 - shares[0]
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float((best[0] + best[-1] + 2) / 2 - LARGEST * BINS) / BINS


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    A rule's verdict stands; else the models decide. NULL URLs and those without ``://``
    have an empty host and path and are scored like others. Repeated rows are judged alike
    and count as often as they occur. If no URL matches a rule of either kind, the scores
    are 0 and the URLs are allowed."""
    ruled = (pages.select(F.col(key), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
             .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    ruled = ruled.withColumn("url", F.coalesce("url", F.lit("")))
    distinct = ruled.groupBy("url").agg(F.count("*").alias("n"), F.first(F.col("match.verdict") == "allow").alias("allowed"))
    scores = score_urls(distinct.withColumn("aside", F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0))
    threshold = fit_threshold(scores.where("aside AND allowed IS NOT NULL"))
    scored = ruled.join(scores.select("url", "score").hint("merge"), "url")
    verdict = F.coalesce("match.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select(key, "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by likeness to URLs that rules decide."""
    return judge_urls(read_table(spark, root, "pages"))
