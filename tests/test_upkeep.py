"""Jobs that write tables: a second run changes nothing, and what they write can be read back."""

import datetime as dt
import glob
import json

import duckdb
import pytest

from quoteloom.operators import book
from quoteloom.plans import upkeep
from quoteloom.sources import store
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_backfill_restores_lost_events_once(spark, base, tmp_path):
    restored = upkeep.store_backfill(spark, base, str(tmp_path))
    got = [r["event_ref"] for r in restored.collect()]
    buffered = set()
    for (value,) in duckdb.sql(f"SELECT value FROM '{base}/tick_topic.parquet' WHERE value IS NOT NULL").fetchall():
        try:
            buffered.add(json.loads(value)["event_ref"])
        except ValueError:
            pass  # truncated text cannot be restored
    stored = {r[0] for r in duckdb.sql(f"SELECT event_ref FROM '{base}/tick_store.parquet'").fetchall()}
    assert sorted(got) == sorted(buffered - stored)
    if got:
        assert spark.read.parquet(str(tmp_path)).count() == len(got)
    assert upkeep.store_backfill(spark, base, str(tmp_path)).isEmpty()


def test_second_bar_correction_finds_nothing(spark, base, tmp_path):
    first = upkeep.bars_correction(spark, base)
    assert first.columns[:3] == upkeep.BAR_KEYS
    final = upkeep._minute_bars(upkeep.read_table(spark, base, "tick_store"))
    final.write.partitionBy("bar_date").parquet(f"{tmp_path}/bars")
    assert upkeep.bars_correction(spark, base, f"{tmp_path}/bars").isEmpty()


def test_category_tables_hold_every_row_and_reruns_change_nothing(spark, base, tmp_path):
    once = spark_rows(upkeep.category_store_load(spark, base, str(tmp_path)))
    assert spark_rows(upkeep.category_store_load(spark, base, str(tmp_path))) == once
    n = duckdb.sql(f"SELECT count(*) FROM '{base}/tick_store.parquet'").fetchall()[0][0]
    assert sum(r[2] for r in once if r[0] == "derivatives_tick_market_data") == n


def test_category_load_writes_no_uncompressed_copies(spark, base, tmp_path):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = glob.glob(f"{folder}/rdd-*")
    upkeep.category_store_load(spark, base, str(tmp_path))
    assert glob.glob(f"{folder}/rdd-*") == before


def test_macro_reload_writes_quarantine_and_is_repeatable(spark, base, tmp_path):
    once = spark_rows(upkeep.macro_reload(spark, base, str(tmp_path)))
    assert once and spark_rows(upkeep.macro_reload(spark, base, str(tmp_path))) == once
    assert once == spark_rows(upkeep.macro_release_load(spark, base))
    bad = spark.read.parquet(f"{tmp_path}/quarantine")
    assert bad.where("reason IS NULL").isEmpty() and not bad.isEmpty()
    lineage = spark.read.parquet(f"{tmp_path}/bronze")
    assert {"time_ingested", "source_table_name", "platform_worker_name"} <= set(lineage.columns)


def test_catalogue_counts_match_their_tables(spark, base):
    found = upkeep.data_catalogue(spark, base).toPandas()
    ticks = found[found["table_name"] == "derivatives_tick_market_data"]
    want = duckdb.sql(f"""SELECT count(DISTINCT event_ref) FROM '{base}/tick_store.parquet'""").fetchall()[0][0]
    assert ticks["rows"].sum() == want
    assert not found.duplicated(["table_name", "source_system_name", "identifier"]).any()


def test_trades_meet_the_quotes_before_them(spark):
    trades = spark.createDataFrame([(5, "CLG0", 1, 10.0), (12, "CLG0", 2, 10.0), (20, "CLG0", 3, 10.0), (1, "NGG0", 4, 2.0)],
                                   "seq long, trading_symbol string, ib_time long, price double")
    changes = spark.createDataFrame(
        [(2, "CLG0", 0, 0, 11.0, 3.0), (3, "CLG0", 1, 0, 9.5, 4.0), (4, "CLG0", 1, 1, 9.0, 1.0),
         (6, "CLG0", 1, 0, 0.0, 0.0), (15, "CLG0", 0, 0, 12.0, 1.0)],
        "seq long, trading_symbol string, side int, position int, price double, size double")
    control = spark.createDataFrame(
        [(0, "CLG0", "l2", "VALID", "ON"), (13, "CLG0", "l2", "INVALID", "DROPPED"), (4, "CLG0", "tick", "INVALID", "ON")],
        "seq long, symbol_code string, feed string, state string, status string")
    rows = {r["seq"]: tuple(r)[4:] for r in book.trade_quotes(trades, changes, control).collect()}
    assert rows == {5: (9.5, 4.0, 11.0, 3.0, 0.5), 12: (None, None, 11.0, 3.0, None),
                    20: (None, None, 12.0, 1.0, None), 1: (None,) * 5}


def test_ticks_without_a_time_stay_in_the_realtime_table(spark):
    noon = dt.datetime(2030, 2, 1, 12)
    rows = spark.createDataFrame([(1, noon), (2, noon - dt.timedelta(days=4)), (3, None)], "seq long, tick_time timestamp")
    hot, expired = store.retention_split(rows, noon, dt.timedelta(days=3))
    assert sorted(r["seq"] for r in hot.collect()) == [1, 3]
    assert [r["seq"] for r in expired.collect()] == [2]
