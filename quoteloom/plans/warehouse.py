"""Jobs of the macro release load, the reference tables and the star-schema warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.dates import utc_date
from quoteloom.operators import macro, serving, warehouse
from quoteloom.plans.legacy import legacy_book_to_l2
from quoteloom.sources.tables import read_table

WEB_SOURCE = "interactive_brokers_web_api_realtime_stream"


def macro_release_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed release fields from wide macro reports; corrected reports replace earlier values."""
    return macro.release_fields(read_table(spark, base, "macro_reports"))[0]


def macro_release_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Release fields that failed to load, with report_id, field and reason."""
    return macro.release_fields(read_table(spark, base, "macro_reports"))[1]


def release_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Whether each macro release reached the platform within one hour."""
    return macro.release_freshness(read_table(spark, base, "macro_reports"))


def symbol_current(spark: SparkSession, base: str) -> DataFrame:
    """Current symbol reference per source and symbol."""
    return macro.symbol_current(read_table(spark, base, "symbol_refs"))


def release_current(spark: SparkSession, base: str) -> DataFrame:
    """Current macro release reference per source, publisher and release code."""
    return macro.release_current(read_table(spark, base, "release_refs"))


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    return serving.dedup_events(read_table(spark, base, "tick_store"))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Calendar over every date of stored ticks and loaded releases."""
    ticks = read_table(spark, base, "tick_store").select(utc_date("tick_time").alias("d"))
    rel = macro_release_load(spark, base).select(utc_date("release_time").alias("d"))
    # Two scalars, the first and last date, come back to the driver.
    row = ticks.unionByName(rel).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return warehouse.dim_date(spark, row["lo"], row["hi"])


def _l2_once(spark: SparkSession, base: str) -> DataFrame:
    """The legacy L2 rows, checkpointed: a fact and its dimensions read them three times, and the
    book fold behind them would otherwise run once per read."""
    return legacy_book_to_l2(spark, base).checkpoint()


def _dims(spark: SparkSession, base: str, ticks: DataFrame, l2: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored instrument and source dimensions over inputs built once by the caller and shared with its fact."""
    instruments = warehouse.dim_instrument(ticks, l2, symbol_current(spark, base))
    sources = warehouse.dim_source_system(read_table(spark, base, "tick_store"), macro_release_load(spark, base), l2)
    return instruments.checkpoint(), sources.checkpoint()


def dim_instrument(spark: SparkSession, base: str) -> DataFrame:
    """Instruments of deduplicated ticks and legacy L2 rows with their specification."""
    return warehouse.dim_instrument(_ticks(spark, base), legacy_book_to_l2(spark, base), symbol_current(spark, base))


def dim_source_system(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sources of the tick store, the release load and the L2 rows."""
    return warehouse.dim_source_system(
        read_table(spark, base, "tick_store"), macro_release_load(spark, base), legacy_book_to_l2(spark, base)
    )


def dim_release(spark: SparkSession, base: str) -> DataFrame:
    """Release dimension from the current release references."""
    return warehouse.dim_release(release_current(spark, base))


def dim_interval(spark: SparkSession, base: str) -> DataFrame:
    """Candle interval dimension."""
    return warehouse.dim_interval(spark)


def fact_derivatives_tick(spark: SparkSession, base: str) -> DataFrame:
    """Tick fact with date, instrument and source keys."""
    ticks = _ticks(spark, base)
    return warehouse.fact_derivatives_tick(ticks, *_dims(spark, base, ticks, _l2_once(spark, base)))


def fact_derivatives_l2(spark: SparkSession, base: str) -> DataFrame:
    """Order-book fact with date, instrument and source keys."""
    l2 = _l2_once(spark, base)
    return warehouse.fact_derivatives_l2(l2, *_dims(spark, base, _ticks(spark, base), l2))


def fact_economic_release(spark: SparkSession, base: str) -> DataFrame:
    """Macro release fact with date, source and release keys."""
    return warehouse.fact_economic_release(
        macro_release_load(spark, base), dim_source_system(spark, base), dim_release(spark, base)
    )


def fact_candles(spark: SparkSession, base: str) -> DataFrame:
    """Candle fact for every interval of the interval dimension."""
    intervals = [(k, s) for k, (_, _, s) in enumerate(sorted(warehouse.INTERVALS, key=lambda x: x[2]), start=1)]
    ticks = _ticks(spark, base)
    return warehouse.fact_candles(ticks, *_dims(spark, base, ticks, _l2_once(spark, base)), intervals)


def mart_5m_candles(spark: SparkSession, base: str, source: str = WEB_SOURCE) -> DataFrame:
    """One source's five-minute candles as the analyst mart."""
    intervals = [(k, s) for k, (_, _, s) in enumerate(sorted(warehouse.INTERVALS, key=lambda x: x[2]), start=1)]
    ticks = _ticks(spark, base)
    instruments, sources = _dims(spark, base, ticks, _l2_once(spark, base))
    candles = warehouse.fact_candles(ticks, instruments, sources, intervals)
    return warehouse.mart_5m_candles(candles, sources, dim_interval(spark, base), source)


# Reference SQL (DuckDB dialect, input tables as views under their names).

SYMBOL_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system_name, symbol_code
                               ORDER BY ingestion_time DESC, tick_size DESC, underlying DESC, price_unit DESC,
                                        contract_unit DESC) AS rn
  FROM symbol_refs
) WHERE rn = 1
"""

RELEASE_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system_name, publisher_code, release_code
                               ORDER BY ingestion_time DESC, release_time DESC NULLS LAST,
                                        release_frequency DESC, release_content DESC) AS rn
  FROM release_refs
) WHERE rn = 1
"""
