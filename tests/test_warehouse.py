"""Dimensions and facts over hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteloom.operators import warehouse


def at(day, hour, minute=0, second=0):
    return dt.datetime(2030, 1, day, hour, minute, second, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    ticks = spark.createDataFrame([
        (1, "web", "CLG30", "stock", at(1, 23, 59, 59), 60.0, 1.0, 10, "r1"),
        (2, "web", "CLG30", "futures", at(2, 0), 61.0, 2.0, None, "r2"),
        (3, "web", "clg30", "futures", at(2, 0), 5.0, 1.0, None, "r3"),
        (4, "tws", "CLG30", "futures", at(3, 12), 62.0, 3.0, 11, "r4"),
    ], "seq long, source_system_name string, symbol_code string, symbol_type string, tick_time timestamp, "
       "price double, size double, open_interest long, event_ref string")
    l2 = spark.createDataFrame([(1, 0, "tws", "NGH30", at(2, 1), "bid", 3.0, 4.0, None)],
                               "seq long, level int, source_system_name string, symbol_code string, l2_time timestamp, "
                               "side string, price double, size double, open_interest long")
    symbols = spark.createDataFrame([("web", "CLG30", "CL", 0.01, "1_USdollar", "1000_barrel")],
                                    "source_system_name string, symbol_code string, underlying string, "
                                    "tick_size double, price_unit string, contract_unit string")
    instruments = warehouse.dim_instrument(ticks, l2, symbols).checkpoint()
    sources = warehouse.dim_source_system(ticks, l2).checkpoint()
    return ticks, l2, instruments, sources


def test_dimensions_number_their_members_by_name(tables):
    _, _, instruments, sources = tables
    got = [tuple(r) for r in instruments.orderBy("instrument_key").collect()]
    assert got == [
        (1, "tws", "CLG30", "futures", None, None, None, None),
        (2, "tws", "NGH30", "futures", None, None, None, None),
        (3, "web", "CLG30", "futures", "CL", 0.01, "1_USdollar", "1000_barrel"),
        (4, "web", "clg30", "futures", None, None, None, None),
    ]
    assert sorted(tuple(r) for r in sources.collect()) == [(1, "tws"), (2, "web")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_facts_find_their_keys_without_a_shuffle(spark, tables, zone):
    ticks, l2, instruments, sources = tables
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        fact = warehouse.fact_derivatives_tick(ticks, instruments, sources)
        got = fact.select("event_ref", "date_key", "instrument_key", "source_system_key", "price", "size", "open_interest")
        assert sorted(tuple(r) for r in got.collect()) == [
            ("r1", 20300101, 3, 2, 60.0, 1.0, 10), ("r2", 20300102, 3, 2, 61.0, 2.0, None),
            ("r3", 20300102, 4, 2, 5.0, 1.0, None), ("r4", 20300103, 1, 1, 62.0, 3.0, 11)]
        book = warehouse.fact_derivatives_l2(l2, instruments, sources).select("date_key", "instrument_key", "source_system_key")
        assert [tuple(r) for r in book.collect()] == [(20300102, 2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan.lower()


def test_candle_fact_holds_every_interval(tables):
    ticks, _, instruments, sources = tables
    full = ticks.withColumns({"open_interest_unit": F.lit("1_contract"), "ingestion_time": F.col("tick_time")})
    fact = warehouse.fact_candles(full, instruments, sources, [(2, 60), (6, 86400)])
    day = fact.where("interval_key = 6 and instrument_key = 3").orderBy("date_key").select(
        "date_key", "open", "high", "low", "close", "volume", "open_interest")
    assert [tuple(r) for r in day.collect()] == [
        (20300101, 60.0, 60.0, 60.0, 60.0, 1, 10), (20300102, 61.0, 61.0, 61.0, 61.0, 2, None)]
    assert fact.where("interval_key = 2").count() == 4
