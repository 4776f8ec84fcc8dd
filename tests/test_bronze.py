"""Bronze loads keep every value's text; lineage columns are added to every row."""

import datetime as dt
import json
import tempfile

from quoteloom.sources.bronze import add_lineage, bronze_load


def test_csv_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="quoteloom-bronze-")
    # Made-up macro report lines for the test, with leading zeros, an empty field and a quoted comma.
    with open(f"{folder}/reports.csv", "w") as fh:
        fh.write('report_id,value,note\n007,1.50,"a, b"\n008,,\n009,1e3,"say ""hi"""\n')
    df = bronze_load(spark, folder, "csv")
    assert all(t == "string" for _, t in df.dtypes)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("007", "1.50", "a, b"), ("008", None, None), ("009", "1e3", 'say "hi"')]


def test_json_keeps_primitives_as_text(spark):
    folder = tempfile.mkdtemp(prefix="quoteloom-bronze-")
    with open(f"{folder}/frames.json", "w") as fh:
        for rec in ({"conid": 495512551, "31": "74.20", "flag": True}, {"conid": "495512552", "31": 74.5}):
            fh.write(json.dumps(rec) + "\n")
    df = bronze_load(spark, folder, "json")
    assert all(t == "string" for _, t in df.dtypes)
    got = sorted((r["conid"], r["31"], r["flag"]) for r in df.collect())
    assert got == [("495512551", "74.20", "true"), ("495512552", "74.5", None)]


def test_lineage_columns(spark):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    at = dt.datetime(2030, 1, 2, 3, 4, 5)
    out = add_lineage(rows, "macro_reports", "loader-1", at).collect()
    assert {(r["source_table_name"], r["platform_worker_name"], r["time_ingested"]) for r in out} == {
        ("macro_reports", "loader-1", at)
    }
