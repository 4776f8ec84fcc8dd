"""Cross-contract analytics, indicators and release studies over the tick store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.codes import contract_code, eight_digit_expiry
from quoteloom.operators import analytics, backtest, contracts, factors, options, serving
from quoteloom.plans.ticks import minute_bars
from quoteloom.plans.warehouse import macro_release_load
from quoteloom.sources.tables import read_table

WEB_SOURCE = "interactive_brokers_web_api_realtime_stream"
BENCHMARK = (WEB_SOURCE, "CLG30")
REGRESSION_WINDOWS = [30, 60, 240]
INDEX_WEIGHTS = {"CLG30": 0.4, "CLH30": 0.2, "NGG30": 0.3, "NGH30": 0.1}


def minute_returns(spark: SparkSession, base: str) -> DataFrame:
    """One-minute simple returns per source and symbol from consecutive one-minute closes."""
    return analytics.minute_returns(minute_bars(spark, base))


def contract_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlations of time-aligned one-minute returns."""
    return analytics.contract_correlations(minute_returns(spark, base))


def rolling_regression(spark: SparkSession, base: str) -> DataFrame:
    """Rolling slope and intercept of each contract's returns on the benchmark contract's."""
    return analytics.rolling_regression(minute_returns(spark, base), BENCHMARK, REGRESSION_WINDOWS)


def synthetic_index(spark: SparkSession, base: str) -> DataFrame:
    """Weighted intraday index of forward-filled one-minute closes."""
    return analytics.synthetic_index(minute_bars(spark, base), WEB_SOURCE, INDEX_WEIGHTS)


def listed_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Eight-digit expiry per category symbol code, from the first listing (smallest seq) holding that code."""
    listings = read_table(spark, base, "contract_listings").where(eight_digit_expiry(F.col("expiry")))
    coded = listings.select(contract_code(F.col("root"), F.col("expiry")).alias("symbol_code"), "seq", "expiry")
    return coded.groupBy("symbol_code").agg(F.min_by("expiry", "seq").alias("expiry"))


def listing_expiries(spark: SparkSession, base: str) -> DataFrame:
    """Expiry date per category symbol code."""
    # An eight-digit expiry that is no calendar date (20300229) has no days to expiry.
    dated = listed_contracts(spark, base).select(
        "symbol_code", F.try_to_date(F.col("expiry"), "yyyyMMdd").alias("expiry_date"))
    return dated.where(F.col("expiry_date").isNotNull())


def cross_sectional_factors(spark: SparkSession, base: str) -> DataFrame:
    """Per root and minute, regression of returns across the curve on days to expiry."""
    return analytics.cross_sectional_factors(minute_returns(spark, base), listing_expiries(spark, base))


def nonlinear_factor_model(spark: SparkSession, base: str) -> DataFrame:
    """Per contract: fixed-point factor loading, least-squares and pseudo-Huber (Newton-Raphson) fits on the
    common factor of one-minute returns."""
    return factors.nonlinear_factor_model(minute_returns(spark, base))[0]


def common_factor(spark: SparkSession, base: str) -> DataFrame:
    """The common factor of one-minute returns per minute, from the fixed-point iteration."""
    return factors.nonlinear_factor_model(minute_returns(spark, base))[1]


def pca_features(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the leading three principal components of the minute return matrix."""
    return analytics.pca_features(minute_returns(spark, base), 3)[0]


def pca_loadings(spark: SparkSession, base: str) -> DataFrame:
    """Loadings of the leading three principal components, per contract."""
    return analytics.pca_features(minute_returns(spark, base), 3)[1]


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    return serving.dedup_events(read_table(spark, base, "tick_store"))


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    """Bollinger bands over full 30-tick frames as indicator rows."""
    return analytics.bollinger_bands(_ticks(spark, base))


def tick_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated ticks joined with their indicator rows by event reference."""
    t = _ticks(spark, base)
    joined = analytics.event_indicators(t, analytics.bollinger_bands(t), "tick")
    return joined.select(
        "seq", "source_system_name", "component_instance_name", "ingestion_time", "exchange_code",
        "symbol_code", "symbol_type", "price", "price_unit", "size", "size_unit", "tick_time", "event_ref",
        "open_interest", "open_interest_unit", "indicator_name", "indicator_value", "indicator_value_unit",
    )


def releases(spark: SparkSession, base: str) -> DataFrame:
    return macro_release_load(spark, base).select("source_system_name", "release_code", "release_time").distinct()


def release_windows(spark: SparkSession, base: str) -> DataFrame:
    """Ticks of linked contracts from five minutes before to fifteen after each macro release."""
    return analytics.release_windows(releases(spark, base), _ticks(spark, base))


def release_reaction(spark: SparkSession, base: str) -> DataFrame:
    """Price move of each linked contract across each macro release."""
    return analytics.release_reaction(release_windows(spark, base))


def calendar_spreads(spark: SparkSession, base: str) -> DataFrame:
    """Front-minus-second one-minute close spread of the live CL and NG curves."""
    universe = contracts.symbol_universe(read_table(spark, base, "contract_listings"))
    return analytics.calendar_spreads(minute_bars(spark, base), universe, WEB_SOURCE)


def volatility_surface(spark: SparkSession, base: str) -> DataFrame:
    """Daily implied volatilities of options on the traded futures, by strike and expiry."""
    return options.volatility_surface(read_table(spark, base, "option_quotes"), read_table(spark, base, "tick_store"))


def continuous_futures(spark: SparkSession, base: str) -> DataFrame:
    """Each root's contracts joined into one back-adjusted daily price series."""
    web = _ticks(spark, base).where(F.col("source_system_name") == WEB_SOURCE)
    return backtest.continuous_futures(web, listed_contracts(spark, base))


def monte_carlo_prices(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles of each contract's simulated price one hour ahead."""
    return backtest.simulated_prices(minute_returns(spark, base))


# Reference SQL (DuckDB dialect, input tables as views under their names).

CONTINUOUS_FUTURES_SQL = """
WITH listed AS (
  SELECT root || CASE WHEN CAST(substr(expiry, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                      THEN substr('FGHJKMNQUVXZ', CAST(substr(expiry, 5, 2) AS INTEGER), 1) ELSE '' END
              || substr(expiry, 3, 2) AS symbol_code, first(CAST(expiry AS BIGINT) ORDER BY seq) AS expiry
  FROM contract_listings WHERE regexp_full_match(expiry, '[0-9]{8}') GROUP BY 1
), ticks AS (
  SELECT t.*, substr(symbol_code, 1, 2) AS root, expiry, CAST(tick_time AS DATE) AS date FROM (
    SELECT * FROM tick_store QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY ingestion_time, seq) = 1
  ) t JOIN listed USING (symbol_code) WHERE source_system_name = 'interactive_brokers_web_api_realtime_stream'
), leaders AS (
  SELECT * FROM (SELECT root, date, symbol_code, expiry, sum(size) AS volume FROM ticks GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY root, date ORDER BY volume DESC, expiry) = 1
), active AS (
  SELECT l.root, l.date, first(e.symbol_code ORDER BY e.expiry DESC) AS symbol_code
  FROM leaders l JOIN leaders e ON e.root = l.root AND e.date <= l.date GROUP BY ALL
), rolls AS (
  SELECT *, lag(symbol_code) OVER (PARTITION BY root ORDER BY date) AS old FROM active
), priced AS (
  SELECT r.root, r.date, r.symbol_code, r.old,
         last(price ORDER BY tick_time, seq) FILTER (WHERE t.symbol_code = r.symbol_code) AS close,
         last(price ORDER BY tick_time, seq) FILTER (WHERE t.symbol_code = r.old) AS old_close
  FROM rolls r JOIN ticks t ON t.root = r.root AND t.date <= r.date GROUP BY ALL
)
SELECT root, date, symbol_code, close, coalesce(symbol_code <> old, false) AS rolled,
       close + coalesce(sum(CASE WHEN symbol_code <> old THEN close - old_close END) OVER (
         PARTITION BY root ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adjusted_close
FROM priced
"""
