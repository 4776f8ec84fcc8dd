"""Avro files under an older and a newer schema."""

import datetime as dt

from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.sources.avro_files import read_avro, write_avro
from quoteloom.sources.tables import read_table
from tests.compare import assert_same, spark_rows

NAME = "tick"


def test_stored_ticks_come_back(spark, data_dir, tmp_path):
    # The odd table holds nulls and repeats; broker times have whole milliseconds.
    ticks = read_table(spark, f"{data_dir}/odd", "tick_store").drop("store_time")
    write_avro(ticks, str(tmp_path), NAME)
    back = read_avro(spark, str(tmp_path), schemas.SEQ_TICK, NAME)
    assert back.schema == schemas.SEQ_TICK
    same = [c for c in ticks.columns if c != "ingestion_time"]
    assert_same(spark_rows(back.select(same)), spark_rows(ticks.select(same)))


def test_old_and_new_records_share_a_folder(spark, tmp_path):
    noon = dt.datetime(2030, 2, 1, 12, tzinfo=dt.timezone.utc)
    old = StructType().add("seq", "long").add("price", "double").add("retired", "string")
    new = StructType().add("seq", "long").add("price", "double").add("tick_time", "timestamp").add("flag", "boolean")
    write_avro(spark.createDataFrame([(1, 2.5, "x"), (2, None, None)], old), str(tmp_path), NAME)
    write_avro(spark.createDataFrame([(3, 4.5, noon, True)], new), str(tmp_path), NAME)
    rows = read_avro(spark, str(tmp_path), new, NAME).orderBy("seq").collect()
    assert [(r["seq"], r["price"], r["flag"]) for r in rows] == [(1, 2.5, None), (2, None, None), (3, 4.5, True)]
    assert [r["tick_time"] and r["tick_time"].astimezone(dt.timezone.utc) for r in rows] == [None, None, noon]
    before = read_avro(spark, str(tmp_path), old, NAME).orderBy("seq").collect()
    assert [tuple(r) for r in before] == [(1, 2.5, "x"), (2, None, None), (3, 4.5, None)]
