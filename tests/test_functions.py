"""Column functions: contract codes, open interest, decimal text, event references, parsing."""

import hashlib

from pyspark.sql import functions as F
from quoteloom.functions.parse import open_interest_value, plain_decimal, unit_multiplier, unit_name, utc_text_timestamp
from quoteloom.functions.refs import plain_double_text, tick_event_ref


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_open_interest_is_not_scaled(spark):
    got = one_col(spark, ["260.9K", "260K", "950", None, "1.2M", "260k", "1,234", "K"], "string", open_interest_value)
    assert got == [260, 260, 950, None, None, None, None, None]


def test_plain_double_text(spark):
    values = [74.25, 2.0, 3.402, 1e7, 12345678.5, 5e-4, 0.00012345, -1.5e-5, 0.0, 0.1 + 0.2, 9999999.0]
    got = one_col(spark, values, "double", plain_double_text)
    assert got == ["74.25", "2.0", "3.402", "10000000.0", "12345678.5", "0.0005", "0.00012345", "-0.000015",
                   "0.0", "0.30000000000000004", "9999999.0"]


def test_tick_event_ref_matches_hashlib(spark):
    row = ("interactive_brokers_web_api_realtime_stream", "CME", "CLZ25", "futures", 1764000000000, 59.87,
           "1_USdollar", 2.0, "1_contract")
    df = spark.createDataFrame([row], "source_system_name string, exchange_code string, symbol_code string, "
                               "symbol_type string, ms long, price double, price_unit string, size double, size_unit string")
    got = df.withColumn("tick_time", F.timestamp_millis("ms")).select(tick_event_ref()).first()[0]
    text = "\u0001".join(["interactive_brokers_web_api_realtime_stream", "CME", "CLZ25", "futures", "1764000000000",
                          "59.87", "1_USdollar", "2.0", "1_contract"])
    assert got == hashlib.sha256(text.encode()).hexdigest()
    assert got == "94ab622830cc640b76b41a91c69109ba164a95ffaf4fc7902fc69d84eac3150d"


def test_plain_decimal(spark):
    got = one_col(spark, [" 1.80 ", "-0.91", "+2", ".5", "3.", "1,004", "5%", "n/a", "", None, "1e3"], "string", plain_decimal)
    assert got == [1.8, -0.91, 2.0, 0.5, 3.0, None, None, None, None, None, None]


def test_utc_text_timestamp(spark):
    got = one_col(spark, ["2030-01-30T03:15:00Z", "2030-01-30 03:15:00", "2030-01-30T03:15:00", "1896739242101",
                          "", None, "2030-13-30T03:15:00Z"], "string", utc_text_timestamp)
    assert [g is not None for g in got] == [True, True, False, False, False, False, False]
    assert got[0] == got[1]


def test_units(spark):
    vals = ["1000_contract", "1_USdollar", "42000_gallons", "contract", "0_x", None, "10_"]
    assert one_col(spark, vals, "string", unit_multiplier) == [1000, 1, 42000, None, None, None, None]
    assert one_col(spark, vals, "string", unit_name) == ["contract", "USdollar", "gallons", None, None, None, None]
