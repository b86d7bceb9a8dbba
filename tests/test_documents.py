"""JSON documents and delivered log files: what counts as whole, and loads that go on after a stop or a reload."""

import json

import pytest
from pyspark.sql import functions as F

from cairn.functions.documents import is_json_object, with_log_fields
from cairn.plans import loading

# Deliberately damaged texts, made up for the test.
DAMAGED = ['{"user_login":"a"} x', '{"user_login":"a"} x}', '{"user_login":"a"}]', '{"user_login":"a"},{"b":1}', '{"user_login":"a"}],["b"',
           '{"user_login":"a"', "{'user_login':'a'}", '[{"user_login":"a"}]', '"a"', "null", "7", "", None]


def test_only_whole_objects_count(spark):
    whole = ['{"user_login":"a"}', ' \n{"user_login":"a", "x":{"y":[1]}}\t']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(whole + DAMAGED)], "i int, raw string")
    fields = {r["i"]: (r["_user_login"], r["_is_object"]) for r in with_log_fields(docs, "raw", ["i"]).collect()}
    assert fields == {i: ("a", True) if i < len(whole) else (None, None) for i in range(len(whole + DAMAGED))}
    assert [r["i"] for r in docs.where(is_json_object(F.col("raw"))).collect()] == list(range(len(whole)))


def write_log(folder, name, *logins):
    folder.mkdir(exist_ok=True)
    events = [{"user_login": who, "user_event": "login", "datetime_iso8601": f"2025-01-0{day} 10:00:00.000", "ip_address": "10.0.0.7"} for who, day in logins]
    (folder / name).write_text(json.dumps(events))


def test_an_interrupted_load_is_written_over(spark, tmp_path):
    folder, typed, rejected, loaded = (tmp_path / n for n in ("files", "typed", "rejected", "loaded"))
    load = lambda: loading.load_new_log_files(spark, str(folder), str(typed), str(rejected), str(loaded))
    write_log(folder, "a.json", ("ann", 1))
    assert load().count() == 1
    write_log(folder, "b.json", ("bob", 1), ("ann", 2))
    # A load that stopped after writing some rows, before its files were listed.
    spark.read.parquet(str(typed)).drop("load").write.parquet(f"{typed}/load=1")
    assert sorted(r["log_file_name"] for r in load().collect()) == ["a.json", "b.json", "b.json"]
    assert load().count() == 3
