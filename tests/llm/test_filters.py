"""Quality rules, language identification and URL filter."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb, log

import pytest
import xxhash

from cairn.llm import language, quality, urls
from cairn.tables import write_and_reload

# Texts made up for the tests.
TEXTS = [None, "", " \n\t", "one", "a b a b a b a", "x y z\nx y z\n\n x y z", "#tag *&| <b> 50% $", "é\xa0è ü\x0bw\fv\r\nu",
         "word " * 300, " ".join(f"w{i}" for i in range(80))]


def brute_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in quality.with_measures(docs).collect():
        m = row["measures"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == brute_measures(row["text"] or "")


def test_binomial_tail_is_exact():
    for k, n, rate in [(0, 10, 0.1), (3, 50, 0.02), (12, 400, 0.05), (5, 5, 0.5)]:
        p = Fraction(str(rate))
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.binomial_tail(k, n, rate) == pytest.approx(float(exact), rel=1e-9)


def test_cutoff_needs_proof():
    levels = len(quality.CUTOFFS) + 1
    bad = [0] * (levels - 1) + [50]
    assert quality.safe_cutoff([20] + [0] * (levels - 1), bad, 0.01, 0.01) is None
    assert quality.safe_cutoff([2000] + [0] * (levels - 1), bad, 0.01, 0.01) is not None
    assert quality.safe_cutoff([1900] + [0] * (levels - 2) + [100], bad, 0.01, 0.01) is None


def test_labels_teach_a_cutoff(spark):
    rows = [(i, " ".join(f"w{i}x{j}{'#$' if i % 2 else ''}" for j in range(60)), "c") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, rows[0][1], "c"), (-1, None, "c")], "doc_id long, text string, measures string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(3000)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *range(0, 3000, 2)}
    assert quality.keep_good(docs, labels.limit(0)).count() == 3001
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_language_of_unseen_text(spark):
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "ein", "ung", "ver"]}
    make = lambda kind, i: " ".join("".join(syllables[kind][(i * 7 + j * k) % 4] for k in (1, 2, 3)) for j in range(i % 5 + 9))
    rows = [(i, make(k, i), k if i < 60 else None, 0) for i in range(100) for k in syllables]
    odd = [(900, None, "aa", 0), (901, "12 34 !!", "bb", 0), (902, "", None, 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    want = Counter(k for i in range(100) for k in syllables)
    assert Counter(r["lang"] for r in kept.collect()) == want
    assert language.keep_identified(docs.where("lang IS NULL")).count() == 0


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_grams_of_urls_are_not_broadcast(spark, monkeypatch):
    plans = {}

    def noted(df, path):
        plans[path.rsplit("/")[-1].rsplit("-")[0]] = df._jdf.queryExecution().executedPlan().toString()
        return write_and_reload(df, path)

    monkeypatch.setattr(urls, "write_and_reload", noted)
    # URLs made up for the test. Their file is small, their grams are many.
    pages = spark.range(300).selectExpr("id AS page_id", "concat('http://made-up.', if(id % 2 = 0, 'net/', 'org/fr/'), id) AS url")
    assert urls.judge_urls(pages).count() == 300
    assert "SortMergeJoin" in plans["scores"] and "Broadcast" not in plans["scores"]


def test_rules_and_parts_of_urls(spark):
    cases = {"http://Example.NET/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
             "x://a.example.net/de/#f": ("a.example.net", "/de/", "net/", "block"),
             "https://badexample.com/de/": ("badexample.com", "/de/", None, None),
             "https://b.example.com/de/1": ("b.example.com", "/de/1", "example.com/de/", "block"),
             "https://x.net": ("x.net", "", None, None), "https://w.org/fr/a://b": ("w.org", "/fr/a://b", "org/fr/", "allow"),
             "no scheme": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    for row, (host, path, rule, verdict) in zip(urls.judge_urls(pages).orderBy("page_id").collect(), cases.values()):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_models_follow_the_examples(spark):
    rows = [f"https://a.org/fr/story-{i}" for i in range(300)] + [f"https://b.net/casino-win-{i}" for i in range(300)]
    asked = [f"https://c.example/story-{i}" for i in range(50)] + [f"https://c.example/casino-win-{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(rows + asked)), "page_id long, url string")
    verdicts = [r["verdict"] for r in urls.judge_urls(pages).where("page_id >= 600").orderBy("page_id").collect()]
    assert verdicts[:50].count("allow") >= 45 and verdicts[50:].count("block") >= 45


def test_scores_equal_exact_counts(spark):
    """Made-up URLs with more contexts than a small table of counts could tell apart."""
    pick = random.Random(8)
    slug = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(50))
    rows = [f"https://{host}/{slug()}" for host in ("a.org/fr", "b.net") for _ in range(500)] + [f"https://c.example/{slug()}" for _ in range(20)]
    seen = {"a": Counter(), "b": Counter()}
    grams = lambda url: [(t[i - k:i], t[i]) for t in ["\0" * 5 + url + "\1"] for i in range(5, len(t)) for k in range(6)]
    for url in rows[:1000]:
        if int.from_bytes(xxhash.xxh64_digest(url, 42), "big", signed=True) % urls.CALIBRATION:
            for context, char in grams(url):
                seen[url[8]].update([(context, char), (context,)])

    def score(url: str) -> float:
        total, pairs = 0.0, grams(url)
        for at in range(0, len(pairs), 6):
            for kind, sign in (("a", 1), ("b", -1)):
                likely = 1 / 256
                for context, char in pairs[at:at + 6]:
                    likely = (seen[kind][context, char] + urls.WEIGHT * likely) / (seen[kind][context,] + urls.WEIGHT)
                total += sign * log(likely)
        return total / (len(pairs) / 6)

    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = urls.judge_urls(pages).where("page_id >= 1000").orderBy("page_id").collect()
    assert [r["score"] for r in found] == pytest.approx([score(u) for u in rows[1000:]], abs=1e-6)
