"""Volatility surfaces: prices made from a known volatility give it back."""

import datetime as dt
import math

import pytest

from quoteloom.operators import options

T0 = dt.datetime(2030, 1, 28, 15, 0)
QUOTES = ("seq long, quote_time timestamp, underlying_code string, expires_at timestamp, strike double, "
          "option_type string, bid double, ask double")
TICKS = "seq long, symbol_code string, tick_time timestamp, price double"


def black(price, strike, vol, years, kind):
    s = vol * math.sqrt(years)
    d1 = math.log(price / strike) / s + s / 2

    def cdf(x):
        return (1 + math.erf(x / math.sqrt(2))) / 2

    if kind == "call":
        return price * cdf(d1) - strike * cdf(d1 - s)
    return strike * cdf(s - d1) - price * cdf(-d1)


def surface(spark, quotes, ticks):
    out = options.volatility_surface(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(ticks, TICKS))
    return {(r["strike"], r["option_type"]): r for r in out.collect()}


def test_known_volatility_comes_back(spark):
    expiry, vol = T0 + dt.timedelta(days=30), 0.4
    quotes = []
    for n, (strike, kind) in enumerate([(70.0, "call"), (70.0, "put"), (80.0, "call"), (75.0, "put"), (95.0, "put")]):
        mid = black(75.0, strike, vol, 30 / 365, kind)
        quotes += [(n, T0, "CLG30", expiry, strike, kind, mid - 0.001, mid + 0.001)] * 2
    # The later tick has the quotes' own time; one after them must not count.
    ticks = [(1, "CLG30", T0 - dt.timedelta(hours=5), 60.0), (2, "CLG30", T0, 74.0), (3, "CLG30", T0, 75.0),
             (4, "CLG30", T0 + dt.timedelta(seconds=1), 90.0)]
    found = surface(spark, quotes, ticks)
    assert len(found) == 5
    for r in found.values():
        assert r["underlying_price"] == 75.0 and r["root"] == "CL"
        assert r["implied_vol"] == pytest.approx(vol, rel=1e-6)


def test_unusable_quotes_and_prices_without_a_volatility(spark):
    expiry = T0 + dt.timedelta(days=1)
    quotes = [
        (1, T0, "CLG30", expiry, 70.0, "call", 5.0, 5.0),  # at intrinsic value
        (2, T0, "CLG30", expiry, 71.0, "call", 75.0, 76.0),  # above the price of the underlying
        (3, T0, "NGG30", expiry, 3.0, "put", 0.1, 0.2),  # no tick of the underlying
        (4, T0, "CLG30", expiry, 72.0, "call", 5.0, 4.0), (5, T0, "CLG30", expiry, 72.0, "call", None, 4.0),
        (6, T0, "CLG30", expiry, 72.0, "CALL", 1.0, 4.0), (7, expiry, "CLG30", expiry, 72.0, "call", 1.0, 4.0),
    ]
    found = surface(spark, quotes, [(1, "CLG30", T0, 75.0)])
    assert sorted(found) == [(3.0, "put"), (70.0, "call"), (71.0, "call")]
    assert all(r["implied_vol"] is None for r in found.values())
    assert found[3.0, "put"]["underlying_price"] is None
