"""Implied volatilities of options on futures, one daily surface per underlying."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quoteloom.functions.dates import utc_date
from quoteloom.operators.fill import latest_before

OPTION = ["underlying_code", "expires_at", "strike", "option_type"]
# A price this close to its limits says nothing about volatility.
LEAST_TIME_VALUE = 1e-6
YEAR_SECONDS = 365 * 86_400
HOUR_MICROS = 3_600_000_000

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _normal(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2)).astype(float)


def total_volatility(price: np.ndarray, strike: np.ndarray, time_value: np.ndarray) -> np.ndarray:
    """Volatility times the root of the time left at which Black's formula gives ``time_value``.

    By put-call parity, the time value of any option is the price of the call or
    put of that strike that is out of the money. With the smaller and the larger
    of price and strike, both have one formula. It rises with volatility, so halving
    an interval finds the answer.
    """
    small, large = np.minimum(price, strike), np.maximum(price, strike)
    gap = np.log(large / small)
    low, high = np.zeros(len(price)), np.full(len(price), 64.0)
    for _ in range(60):
        s = (low + high) / 2
        d = s / 2 - gap / s
        below = small * _normal(d) - large * _normal(d - s) < time_value
        low, high = np.where(below, s, low), np.where(below, high, s)
    return (low + high) / 2


@F.pandas_udf(DoubleType())
def _total_volatility(price: pd.Series, strike: pd.Series, time_value: pd.Series) -> pd.Series:
    out, known = np.full(len(price), np.nan), time_value.notna().to_numpy()
    if known.any():
        out[known] = total_volatility(*(c.to_numpy(float)[known] for c in (price, strike, time_value)))
    return pd.Series(out).astype(object).where(known, None)


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """The last usable two-sided quote of each option and UTC date."""
    usable = (F.col("bid") >= 0) & (F.col("bid") <= F.col("ask")) & (F.col("ask") > 0) & ~F.isnan("ask") & (
        F.col("strike") > 0) & F.col("option_type").isin("call", "put") & (F.col("quote_time") < F.col("expires_at"))
    last = F.max(F.struct("quote_time", "seq", "bid", "ask")).alias("q")
    return quotes.where(usable).groupBy(utc_date("quote_time").alias("surface_date"), *OPTION).agg(last).select(
        "surface_date", *OPTION, "q.quote_time", ((F.col("q.bid") + F.col("q.ask")) / 2).alias("mid"))


def with_underlying_price(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the price of the underlying's latest tick at or before each quote."""
    # Twice the time leaves room for quotes to come right after the ticks of their own microsecond.
    prices = (ticks.groupBy(F.col("symbol_code").alias("underlying_code"), (2 * F.unix_micros("tick_time")).alias("_at"))
              .agg(F.max(F.struct("seq", "price")).getField("price").alias("underlying_price")))
    timed = quotes.withColumn("_at", 2 * F.unix_micros("quote_time") + 1)
    found = latest_before(timed, prices, ["underlying_code"], "_at", ["underlying_price"], 2 * HOUR_MICROS)
    return found.withColumnRenamed("asof_underlying_price", "underlying_price").drop("_at")


def volatility_surface(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per date and option: closing mid price, price of the underlying and implied yearly volatility.

    The volatility is null where no positive price of the underlying is known or the
    mid price leaves no room for one.
    """
    price, strike, mid = F.col("underlying_price"), F.col("strike"), F.col("mid")
    is_call = F.col("option_type") == "call"
    intrinsic = F.greatest(F.when(is_call, price - strike).otherwise(strike - price), F.lit(0.0))
    solvable = (price > 0) & (mid - intrinsic > LEAST_TIME_VALUE) & (
        F.when(is_call, price).otherwise(strike) - mid > LEAST_TIME_VALUE)
    years = (F.unix_micros("expires_at") - F.unix_micros("quote_time")) / F.lit(1e6 * YEAR_SECONDS)
    rows = with_underlying_price(closing_quotes(quotes), ticks).withColumn(
        "_value", F.when(solvable, mid - intrinsic))
    return rows.select(
        "surface_date", F.substring("underlying_code", 1, 2).alias("root"), *OPTION, "quote_time", "mid",
        "underlying_price", (_total_volatility(price, strike, F.col("_value")) / F.sqrt(years)).alias("implied_vol"))
