"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in labelled
text of a language. The better the language fits, the longer the phrases and the
fewer of them there are; the language with the fewest wins. Phrases are found with a
suffix automaton of each language's labelled text, which follows a text character by
character. Texts of a batch are cut into equal stretches that all take their next
step together, so the work runs in array operations and whole texts of any length
are parsed in bounded memory.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.workers import kept_in_worker
from cairn.tables import read_table

#: Labelled rows per language, and characters of each, that the automata are built from.
SAMPLE_ROWS, SAMPLE_CHARS = 100, 600
#: Characters of a stretch, and of all stretches parsed together.
STRETCH, TOGETHER = 256, 1 << 22
#: Answer for a text without letters.
UNKNOWN = "und"
#: Smallest score at which a document's language counts as identified.
LEAST_SCORE = 0.5

#: Classes of characters: padding after a text, what is no letter, and other letters.
PAD, BLANK, RARE = 0, 1, 2


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell the substrings of ``codes``."""
    following, link, longest, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(following)
        following.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = state
            at = link[at]
        if at >= 0:
            target = following[at][code]
            if longest[target] == longest[at] + 1:
                link[state] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = link[state] = copy
                while at >= 0 and following[at].get(code) == target:
                    following[at][code] = copy
                    at = link[at]
        last = state
    return following


def phrase_table(following: list[dict[int, int]], classes: int) -> np.ndarray:
    """Next step for each (state, class): twice the row of the next state, plus 1 if a phrase ends there.

    Where no phrase goes on, a new one starts with the character; padding leads back to the start."""
    first = np.array([2 * classes * following[0].get(c, 0) + 1 for c in range(classes)], np.int32)
    table = np.tile(first, (len(following), 1))
    for state, targets in enumerate(following):
        for code, target in targets.items():
            table[state, code] = 2 * classes * target
    table[:, PAD] = 0
    return table.ravel()


class Parser:
    """Counts phrases of texts against the labelled text of each language."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in sample]
        letters = letter_table()
        texts = [code_points(text) for _, text in sample]
        known, seen = np.unique(np.concatenate([t[letters[t]] for t in texts]), return_counts=True)
        known = known[np.argsort(-seen, kind="stable")][:120]
        self.classes = RARE + 1 + len(known)
        self.class_of = np.where(letters, RARE, BLANK).astype(np.uint8)
        self.class_of[known] = np.arange(RARE + 1, self.classes)
        self.size = max(map(len, texts))
        self.tables = [phrase_table(suffix_automaton(self.encode(t).tolist()), self.classes) for t in texts]

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Character classes, with runs of characters that are no letters reduced to one."""
        codes = self.class_of[points]
        kept = codes != BLANK
        kept[1:] |= codes[:-1] != BLANK
        return codes[kept]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each encoded text in each language."""
        counts = np.zeros((len(texts), len(self.languages)))
        pieces = [-(-len(t) // STRETCH) for t in texts]
        codes = np.zeros((sum(pieces), STRETCH), np.uint8)
        at = 0
        for text, n in zip(texts, pieces):
            codes[at:at + n].reshape(-1)[:len(text)] = text
            at += n
        steps = np.ascontiguousarray(codes.T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        for language, table in enumerate(self.tables):
            state = np.zeros(len(codes), np.int32)
            ended = np.zeros(len(codes), np.int32)
            for step in steps:
                state = table[state + step]
                ended += state & 1
                state >>= 1
            counts[:, language] = np.bincount(owner, ended, len(texts))
        return counts

    def judge(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        named, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        waiting, encoded, size = [], [], 0
        for i, text in enumerate(texts):
            codes = self.encode(code_points(text))
            if (codes > BLANK).any():
                waiting.append(i)
                encoded.append(codes)
                size += len(codes)
            if waiting and (size >= TOGETHER or i == len(texts) - 1):
                counts = self.phrases(encoded)
                # A phrase is named by its position in the labelled text, so each one more makes
                # the text less likely by that factor.
                likely = np.exp((counts.min(axis=1, keepdims=True) - counts) * np.log(self.size))
                for j, best, score in zip(waiting, counts.argmin(axis=1), 1 / likely.sum(axis=1)):
                    named[j], scores[j] = self.languages[best], float(score)
                waiting, encoded, size = [], [], 0
        return named, scores


@kept_in_worker
def load_parser(sample: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(sample)


def language_sample(labelled: DataFrame, text: str = "text", language: str = "lang",
                    rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """Labelled text of each language, ordered by language.

    At most ``rows`` texts of a language, chosen by a hash of the text, and ``chars``
    characters of each: the sample's size depends on the number of languages only. Rows
    with a NULL text or language and repeated texts add nothing."""
    order = Window.partitionBy("language").orderBy("order", "sample")
    chosen = (labelled.where(F.col(language).isNotNull() & (F.length(text) > 0))
              .select(F.col(language).alias("language"), F.xxhash64(text).alias("order"), F.substring(text, 1, chars).alias("sample"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
              .groupBy("language").agg(F.array_join(F.array_sort(F.collect_set("sample")), "\n").alias("sample")))
    return tuple(sorted((r["language"], r["sample"]) for r in chosen.collect() if any(map(str.isalpha, r["sample"]))))


def identify_language(text: Column, sample: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``language`` and ``score`` for each whole text.

    The score, from 0 to 1, is the language's share of the likelihoods that the phrase
    counts imply. A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the sample is empty. Ties go to the language first in the alphabet."""

    @F.arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        given = [t.as_py() or "" for t in texts]
        named, scores = load_parser(sample).judge(given) if sample else ([UNKNOWN] * len(given), [0.0] * len(given))
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return identify(text)


def held_out(key: Column) -> Column:
    """Whether a document belongs to the fifth that nothing is learned from; never so for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_identified(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with ``lang`` filled in where it was NULL.

    Learns from the labelled rows themselves. Texts without letters and those that fit
    several languages alike go; if no row is labelled, none can be told and all go."""
    names = docs.columns
    judged = docs.select(F.struct(*names).alias("doc"), identify_language(F.col("text"), language_sample(docs)).alias("found"))
    return (judged.where(F.col("found.score") >= least)
            .select(*(F.coalesce("doc.lang", "found.language").alias(n) if n == "lang" else F.col("doc")[n].alias(n) for n in names)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    sample = language_sample(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), sample).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))
