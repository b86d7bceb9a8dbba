"""Quality rules whose cutoffs are chosen with a guarantee on false rejections.

Rules measure each whole text with built-in functions. Labelled documents show how
often each cutoff of a grid would reject a good text. For every rule and stratum of
text lengths the cutoffs are tested from the mildest to the strictest: a cutoff is
safe if the exact binomial tail proves that it rejects less than the rule's share of
the tolerated rate of good texts. Testing in this fixed order stops at the first
failure, and the error level is divided by the number of rules and strata, so that
with probability ``1 - ERROR`` all bounds hold at once. Among the safe cutoffs the one
that rejects the most bad texts net of good ones applies. Where labels are too few to
prove anything, a rule rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload

#: White space between words, as characters of a class.
BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Rate of good texts that the rules together may reject in a stratum, and the chance
#: that any bound fails.
FALSE_REJECTION, ERROR = 0.03, 0.05
#: Lowest number of words of each stratum after the first.
STRATA = (150, 500)
#: Shares of a text by which it can be rejected: (rule, fault, out of).
RULES = (
    ("symbols", "n_symbols", "word_chars"),
    ("repeated words", "n_repeat_words", "n_words"),
    ("repeated lines", "n_dup_lines", "n_lines"),
    ("exclamations", "n_exclamations", "n_words"),
)
#: Cutoffs tried for every rule, strictest first.
CUTOFFS = tuple(round(0.01 * 1.15 ** i, 4) for i in range(33))
#: Base rules: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``measures`` that counts words, characters, symbols, lines
    and repetitions of each whole text; a NULL text counts as empty.

    Windows of three words are compared by sorting their 64-bit hashes within the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = body
    for blank in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    count = lambda characters: sum((F.octet_length(body) - F.octet_length(F.replace(body, F.lit(c)))
                                    for c in characters), F.lit(0)).cast("long")
    measured = docs.withColumn("measures", F.struct(
        F.array_remove(F.split(spaced, " "), "").alias("words"), lines.alias("lines"),
        count(SYMBOLS).alias("n_symbols"), count("!").alias("n_exclamations")))
    words = F.col("measures.words")
    measured = measured.withColumn("measures", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("measures.n_symbols"), F.col("measures.n_exclamations"), F.size("measures.lines").cast("long").alias("n_lines"),
        (F.size("measures.lines") - F.size(F.array_distinct("measures.lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
                F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))).alias("windows")))
    windows = F.col("measures.windows")
    placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    kept = [F.col(f"measures.{name}").alias(name) for name in
            ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_exclamations")]
    measured = measured.withColumn("measures", F.struct(
        *kept, F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).alias("windows")))
    ordered = F.col("measures.windows")
    repeated = F.filter(ordered, lambda entry, i: (entry["window"] == F.get(ordered, i - 1)["window"])
                        | (entry["window"] == F.get(ordered, i + 1)["window"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda e: F.array(e["at"], e["at"] + 1, e["at"] + 2))))
    return measured.withColumn("measures", F.struct(
        *kept, F.coalesce(F.array_size(covered), F.lit(0)).cast("long").alias("n_repeat_words")))


def base_failed() -> Column:
    """Whether a text is too short or mostly made of repeated word windows."""
    return ((F.col("measures.n_words") < LEAST_WORDS)
            | (100 * F.col("measures.n_repeat_words") > MOST_REPEATED * F.col("measures.n_words")))


def stratum() -> Column:
    return sum((F.when(F.col("measures.n_words") >= least, 1).otherwise(0) for least in STRATA), F.lit(0))


def share(fault: str, out_of: str) -> Column:
    """Fault per unit of text; 0 where there is no text."""
    return F.coalesce(F.try_divide(F.col(f"measures.{fault}"), F.col(f"measures.{out_of}")), F.lit(0.0))


def binomial_tail(k: int, n: int, rate: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials, exact to rounding."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - rate) / ((n - k + 1) * rate)
        k -= 1
    return min(total, 1.0)


def safe_cutoff(good: list[int], bad: list[int], rate: float, error: float) -> float | None:
    """The cutoff to apply, from how many good and bad texts each number of cutoffs rejects.

    ``good[i]`` counts the good texts whose share exceeds exactly the ``i`` lowest cutoffs."""
    n, best, chosen = sum(good), 0, None
    for i in reversed(range(len(CUTOFFS))):
        rejected = sum(good[i + 1:])
        if not n or rejected > rate * n or binomial_tail(rejected, n, rate) > error:
            break
        gain = sum(bad[i + 1:]) - rejected
        if gain > best:
            best, chosen = gain, CUTOFFS[i]
    return chosen


def fit_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> dict[tuple[int, str], float]:
    """Cutoff for each (stratum, rule) that has a safe and useful one.

    ``labels`` holds 1 for good and 0 for bad texts; NULL labels are ignored, and a key
    labelled both ways counts as bad. Only counts per stratum, rule and cutoff reach the
    Spark driver, a number fixed by the grid."""
    verdicts = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
                .groupBy(F.col(key).alias("labelled")).agg(F.min(label).alias("good")))
    grid = F.array(*map(F.lit, CUTOFFS))
    levels = F.array(*(F.struct(F.lit(rule).alias("rule"), F.size(F.filter(grid, lambda c: c < share(fault, of))).alias("level"))
                       for rule, fault, of in RULES))
    counts = (measured.where(~base_failed()).select(F.col(key).alias("labelled"), stratum().alias("stratum"), levels.alias("levels"))
              .join(verdicts, "labelled").select("stratum", "good", F.inline("levels"))
              .groupBy("stratum", "rule", "level", "good").count().collect())
    cutoffs = {}
    tests = len(RULES) * (len(STRATA) + 1)
    for s in range(len(STRATA) + 1):
        for rule, _, _ in RULES:
            tally = {(r["good"], r["level"]): r["count"] for r in counts if (r["stratum"], r["rule"]) == (s, rule)}
            good, bad = ([tally.get((kind, i), 0) for i in range(len(CUTOFFS) + 1)] for kind in (1, 0))
            cutoff = safe_cutoff(good, bad, false_rejection / len(RULES), error / tests)
            if cutoff is not None:
                cutoffs[s, rule] = cutoff
    return cutoffs


def passes(cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a measured text passes the base rules and every fitted cutoff."""
    within = ~base_failed()
    for (s, rule), cutoff in cutoffs.items():
        fault, of = next((fault, of) for name, fault, of in RULES if name == rule)
        within &= ~((stratum() == s) & (share(fault, of) > cutoff))
    return within


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns.

    Rows with a NULL or empty text have no words and go; repeated rows are judged alike;
    a NULL key is judged by its text. Without labels only the base rules apply."""
    names = docs.columns
    stored = write_and_reload(with_measures(docs.select(F.struct(*names).alias("doc"), F.col(key).alias("doc_key"),
                                                        F.col(text).alias("doc_text")), "doc_text").drop("doc_text"),
                              new_location(docs.sparkSession, "measured"))
    return stored.where(passes(fit_cutoffs(stored, labels.select(F.col(key).alias("doc_key"), "quality"), "doc_key"))).select("doc.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    stored = write_and_reload(with_measures(read_table(spark, root, "documents").select("doc_id", "text")).drop("text"),
                              new_location(spark, "measures"))
    cutoffs = fit_cutoffs(stored, read_table(spark, root, "labels"))
    counts = [F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return stored.select("doc_id", *counts, base_failed().alias("base_failed"), passes(cutoffs).alias("kept"))
