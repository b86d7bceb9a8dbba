"""JSON document expressions: typed extraction, runtime types, flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.clock import parse_event_time

LOG_KEYS = ["datetime_iso8601", "user_event", "user_login", "ip_address"]


def sealed(text: Column, closing: str) -> Column:
    """``text`` as the first element of a JSON array whose second one, ``closing`` around a seal, ends it.

    JSON functions stop after the first value of a text. Only if the text is exactly one
    value does the array have two elements, the seal last; text after a closing brace or
    bracket breaks that. The seal depends on the text, so no text can hold its own."""
    return F.concat(F.lit("["), text, F.lit(","), F.replace(F.lit(closing), F.lit("?"), seal_of(text)), F.lit("]"))


def seal_of(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


STRICT = {"allowSingleQuotes": "false"}


def with_log_fields(df: DataFrame, raw: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the raw text fields ``_datetime_iso8601``, ``_user_event``,
    ``_user_login`` and ``_ip_address`` of the JSON document in ``raw`` (NULL when
    the key is absent or JSON null), and ``_is_object``, which is true if the whole text is
    one JSON object. Of any other text, all fields are NULL.

    Each document is parsed once for all keys. ``inline`` is a generator, so it keeps later
    filters on the fields above it, and the optimizer cannot push them down as separate
    parses of the document."""
    fields = ", ".join(f"{k} string" for k in LOG_KEYS)
    parsed = F.from_json(sealed(F.col(raw), '{"_seal":"?"}'), f"array<struct<{fields}, _seal string>>", STRICT)
    whole = lambda v: (F.size(v) == 2) & (v[1]["_seal"] == seal_of(F.col(raw))) & v[0].isNotNull()
    named = lambda v: F.struct(*[v[0][k].alias(f"_{k}") for k in LOG_KEYS], F.lit(True).alias("_is_object"))
    return df.select(*keep, F.inline(F.transform(F.array(parsed), lambda v: F.when(whole(v), named(v)))))


def typed_log_values() -> list[Column]:
    """Typed columns from the fields added by :func:`with_log_fields`."""
    return [parse_event_time(F.col("_datetime_iso8601")).alias("datetime_iso8601"),
            F.col("_user_event").alias("user_event"), F.col("_user_login").alias("user_login"),
            F.col("_ip_address").alias("ip_address")]


def object_text(raw: Column) -> Column:
    """The text if it is exactly one JSON object, else NULL."""
    parsed = F.from_json(sealed(raw, '"?"'), "array<string>", STRICT)
    whole = F.exists(F.array(parsed), lambda v: (F.size(v) == 2) & (v[1] == seal_of(raw)))
    return F.when(raw.rlike(r"^\s*\{") & whole, raw)


def is_json_object(raw: Column) -> Column:
    """True when the whole text is one JSON object."""
    return object_text(raw).isNotNull()


def has_key(raw: Column, key: str) -> Column:
    """True when the text is a JSON object holding ``key`` (even with a JSON null)."""
    v = F.try_parse_json(raw)
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def variant_type_name(v: Column) -> Column:
    """Runtime JSON type of a variant: OBJECT, ARRAY, VARCHAR, INTEGER, DECIMAL,
    DOUBLE, BOOLEAN or NULL_VALUE."""
    s = F.schema_of_variant(v)
    head = F.regexp_extract(s, r"^([A-Z_]+)", 1)
    return (F.when(head == "OBJECT", "OBJECT")
            .when(head == "ARRAY", "ARRAY")
            .when(head == "STRING", "VARCHAR")
            .when(head.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "INTEGER")
            .when(s.rlike(r"^DECIMAL\(\d+,0\)"), "INTEGER")
            .when(head == "DECIMAL", "DECIMAL")
            .when(head.isin("DOUBLE", "FLOAT"), "DOUBLE")
            .when(head == "BOOLEAN", "BOOLEAN")
            .when(head == "VOID", "NULL_VALUE")
            .otherwise(head))
