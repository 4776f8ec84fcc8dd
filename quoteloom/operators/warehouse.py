"""Star-schema warehouse: dimensions, facts and the five-minute candle mart.

Dimensions are small next to the facts (instruments, sources, releases,
dates, intervals), so they are broadcast behind a row-count check and facts
are not shuffled on a handful of source names. Give stored dimensions to the
facts: the check counts their rows. Surrogate keys number the
members in code-point order of their natural keys; they are stable only
under a full rebuild, which is how the warehouse is loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.dates import utc_date
from quoteloom.operators.bars import bars_from_ticks, rollup_bars
from quoteloom.operators.lookup import small_side

# Candle intervals of the interval dimension: value, unit and seconds.
INTERVALS = [(1, "second", 1), (1, "minute", 60), (5, "minute", 300), (15, "minute", 900), (1, "hour", 3600), (1, "day", 86400)]


def date_key(time) -> F.Column:
    """The UTC date of a timestamp as yyyymmdd."""
    return key_of_date(utc_date(time))


def key_of_date(d) -> F.Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(spark: SparkSession, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Calendar rows from ``first`` to ``last`` inclusive; ISO day of week, Monday = 1."""
    schema = "date_key int, date date, year int, month int, day int, day_of_week int"
    if first is None or last is None:
        return spark.createDataFrame([], schema)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("date"))
    return cal.select(
        key_of_date("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        (F.weekday("date") + 1).cast("int").alias("day_of_week"),
    )


def _numbered(members: DataFrame, keys: list[str], name: str) -> DataFrame:
    # Dimension members only: bounded by the reference data, not by the facts.
    w = Window.orderBy(*keys)
    return members.withColumn(name, F.row_number().over(w).cast("int"))


def dim_instrument(ticks: DataFrame, l2: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per source and symbol of ticks and L2 rows, typed from the latest tick and specified by reference."""
    keys = ["source_system_name", "symbol_code"]
    from_ticks = ticks.groupBy(*keys).agg(
        F.max_by("symbol_type", F.struct("tick_time", "seq")).alias("symbol_type")
    )
    from_l2 = l2.select(*keys).distinct().withColumn("l2_type", F.lit("futures"))
    members = from_ticks.join(from_l2, keys, "full").select(
        *keys, F.coalesce("symbol_type", "l2_type").alias("symbol_type")
    )
    spec = small_side(symbols.select(*keys, "underlying", "tick_size", "price_unit", "contract_unit"))
    out = _numbered(members.join(spec, keys, "left"), keys, "instrument_key")
    return out.select(
        "instrument_key", *keys, "symbol_type", "underlying", "tick_size", "price_unit", "contract_unit"
    )


def dim_source_system(*names: DataFrame) -> DataFrame:
    """Distinct source names across inputs (each a DataFrame with ``source_system_name``)."""
    parts = [n.select("source_system_name").distinct() for n in names]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return _numbered(u.distinct(), ["source_system_name"], "source_system_key").select(
        "source_system_key", "source_system_name"
    )


def dim_release(current: DataFrame) -> DataFrame:
    """One row per current release reference."""
    keys = ["source_system_name", "publisher_code", "release_code"]
    return _numbered(current, keys, "release_key").select(
        "release_key", *keys, "release_frequency", "release_content"
    )


def dim_interval(spark: SparkSession, intervals=INTERVALS) -> DataFrame:
    """Candle intervals with their normalised duration, keyed by increasing duration."""
    rows = [(i + 1, v, u, s) for i, (v, u, s) in enumerate(sorted(intervals, key=lambda x: x[2]))]
    return spark.createDataFrame(rows, "interval_key int, interval_value int, interval_unit string, duration_seconds int")


def _keys(df: DataFrame, instruments: DataFrame, sources: DataFrame) -> DataFrame:
    ins = instruments.select("source_system_name", "symbol_code", "instrument_key")
    return (df.join(small_side(ins), ["source_system_name", "symbol_code"])
            .join(small_side(sources), "source_system_name"))


def fact_derivatives_tick(ticks: DataFrame, instruments: DataFrame, sources: DataFrame) -> DataFrame:
    """Deduplicated ticks with date, instrument and source keys."""
    return _keys(ticks, instruments, sources).select(
        "event_ref", date_key(F.col("tick_time")).alias("date_key"), "instrument_key", "source_system_key",
        "tick_time", "price", "size", "open_interest",
    )


def fact_derivatives_l2(l2: DataFrame, instruments: DataFrame, sources: DataFrame) -> DataFrame:
    """L2 rows with date, instrument and source keys."""
    return _keys(l2, instruments, sources).select(
        "seq", "level", date_key(F.col("l2_time")).alias("date_key"), "instrument_key", "source_system_key",
        "l2_time", "side", "price", "size", "open_interest",
    )


def fact_economic_release(economic: DataFrame, sources: DataFrame, releases: DataFrame) -> DataFrame:
    """Release fields with date, source and (when referenced) release keys."""
    rel = releases.select("source_system_name", "publisher_code", "release_code", "release_key")
    joined = economic.join(sources, "source_system_name").join(
        rel, ["source_system_name", "publisher_code", "release_code"], "left"
    )
    return joined.select(
        "event_ref", date_key(F.col("release_time")).alias("date_key"), "source_system_key", "release_key",
        "release_time", "release_field", "release_field_value", "release_field_value_unit",
    )


CANDLE_FACT_COLUMNS = [
    "date_key", "instrument_key", "source_system_key", "interval_key", "candle_end_time", "open", "high",
    "low", "close", "volume", "open_interest",
]


def fact_candles(ticks: DataFrame, instruments: DataFrame, sources: DataFrame, intervals: list[tuple[int, int]]) -> DataFrame:
    """Candles for every ``(interval_key, seconds)``: finest from ticks, coarser rolled up when they divide.

    Ticks are read once; each coarser interval aggregates the finest
    interval that divides it, never the ticks again.
    """
    ordered = sorted(intervals, key=lambda x: x[1])
    built: dict[int, DataFrame] = {}
    parts = []
    for key, secs in ordered:
        base = max((s for s in built if secs % s == 0), default=None)
        bars = bars_from_ticks(ticks, secs) if base is None else rollup_bars(built[base], secs)
        built[secs] = bars
        parts.append(bars.withColumn("interval_key", F.lit(key).cast("int")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return _keys(u, instruments, sources).select(
        date_key(F.col("bar_start_time")).alias("date_key"), "instrument_key", "source_system_key",
        "interval_key", F.col("bar_end_time").alias("candle_end_time"), "open", "high", "low", "close",
        "volume", "open_interest",
    )


def mart_5m_candles(candles: DataFrame, sources: DataFrame, intervals: DataFrame, source: str) -> DataFrame:
    """One source's five-minute candles, labelled ``5_minute``."""
    src = sources.where(F.col("source_system_name") == source).select("source_system_key")
    five = intervals.where((F.col("interval_value") == 5) & (F.col("interval_unit") == "minute")).select("interval_key")
    picked = candles.join(small_side(src), "source_system_key").join(small_side(five), "interval_key")
    return picked.select(
        "date_key", "instrument_key", "candle_end_time", "open", "high", "low", "close", "volume",
        "open_interest", F.lit("5_minute").alias("interval_label"),
    )
