"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is stored before the
next one reads them. Run all of them with ``run``, or take single ones from ``STAGES``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cairn.llm.language import keep_identified
from cairn.llm.near_duplicates import keep_one_of_each
from cairn.llm.packing import pack_documents
from cairn.llm.quality import keep_good
from cairn.llm.repeats import without_repeats
from cairn.tables import new_location, read_table, write_and_reload


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are too short, repetitive, or beyond a cutoff fitted to the table ``labels``."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose language cannot be told and fills in missing languages."""
    return keep_identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group with nearly equal text, which shares 80 percent of its word shingles or more."""
    return keep_one_of_each(docs, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out that occur more than once and have about fifty words or more."""
    return without_repeats(docs, length=PASSAGE_BYTES)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: Bytes of the shortest repeated passage to cut: about fifty words of six bytes, spaces included.
PASSAGE_BYTES = 300

STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_dedup),
    ("repeated passages", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), new_location(spark, name.replace(" ", "-")))
    return docs
