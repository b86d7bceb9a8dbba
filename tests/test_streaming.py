"""Streaming jobs on small files built here: a continuous trigger, a restart, and a
file delivered twice."""

import time

from pyspark.sql.types import LongType, StringType, StructField, StructType
from cairn.streaming.files import ingest_csv, read_table

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])


def test_csv_stream_runs_continuously_and_resumes(spark, tmp_path):
    src, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    src.mkdir()
    # Made-up order files.
    (src / "a.csv").write_text("id,name\n1,x\n2,y\n")
    q = ingest_csv(spark, str(src), SCHEMA, out, ck, every="1 second")
    q.processAllAvailable()
    q.stop()
    (src / "b.csv").write_text("id,name\n3,z\n")
    (src / "a.csv").write_text("id,name\n1,x\n2,y\n")
    ingest_csv(spark, str(src), SCHEMA, out, ck)
    assert sorted(tuple(r) for r in read_table(spark, out).collect()) == [(1, "x"), (2, "y"), (3, "z")]
