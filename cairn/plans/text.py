"""Text jobs: chat message lists per conversation and batch model inference over a
prompt column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import read_table

DEFAULT_SYSTEM_TEXT = ('Analyze this review and determine the overall sentiment. Answer with just "Positive", '
                       '"Negative", or "Neutral"')


def chat_messages(conversations: DataFrame, system_text: str = DEFAULT_SYSTEM_TEXT) -> DataFrame:
    """Per conversation: a system message followed by its turns in order (ties by role,
    then text; NULLs sort last), as ``array<struct<role, content>>``, and the message
    count."""
    key = []
    for c in ("turn", "role", "text"):
        key += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    turns = (conversations.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(*key))).alias("_t")))
    system = F.array(F.struct(F.lit("system").alias("role"), F.lit(system_text).alias("content")))
    msgs = F.concat(system, F.transform("_t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("content"))))
    return turns.select("conv_id", F.size(msgs).alias("n_messages"), msgs.alias("messages"))


def chat_history(spark: SparkSession, root: str, system_text: str = DEFAULT_SYSTEM_TEXT) -> DataFrame:
    """Each conversation's ordered role/content messages, ready for a chat model."""
    return chat_messages(read_table(spark, root, "conversations"), system_text)


TextModel = Callable[[pd.Series], pd.Series]


def apply_text_model(df: DataFrame, prompt_col: str, model: TextModel, summarizer: TextModel | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Run ``model`` over ``prompt_col`` in Arrow batches on the executors
    (``mapInPandas``), and optionally ``summarizer`` over each completion. A NULL
    prompt gives NULL outputs and is never sent to a model. ``model`` and
    ``summarizer`` take and return a pandas Series of text."""
    keep = keep or []
    cols = [*keep, prompt_col]
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols]
                       + ["completion string", "summary string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = pdf[prompt_col]
            present = prompts.notna()
            completion = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            summary = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            if present.any():
                completion[present] = list(model(prompts[present].astype(str)))
                if summarizer is not None:
                    done = present & completion.notna()
                    if done.any():
                        summary[done] = list(summarizer(completion[done].astype(str)))
            out = pdf[cols].copy()
            out["completion"] = completion
            out["summary"] = summary
            yield out

    return df.select(*cols).mapInPandas(run, schema)


# ----------------------------------------------------- reference SQL (DuckDB)

CHAT_HISTORY_SQL = """
SELECT conv_id, CAST(count(*) + 1 AS INTEGER) AS n_messages,
       list_concat([{'role': 'system', 'content': 'Analyze this review and determine the overall sentiment. '
                     || 'Answer with just "Positive", "Negative", or "Neutral"'}],
                   list({'role': role, 'content': text} ORDER BY turn, role, text)) AS messages
FROM conversations GROUP BY conv_id
"""
