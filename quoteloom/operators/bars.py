"""OHLCV bars from ticks, and coarse bars rolled up from fine ones.

Buckets are ``[start, start + interval)`` aligned to the UTC epoch by
``tick_time``. Open and close are the prices of the first and last tick by
``(tick_time, seq)``; volume is the sum of size truncated to a long; open
interest is the last non-null value, with the unit of that same tick. Empty
buckets give no row.

Every aggregate here is decomposable, so Spark combines partial aggregates
map-side before the shuffle: a hot contract costs one partial row per map
task and bucket, not one task holding all its ticks. Coarse intervals are
rolled up from finer bars instead of rereading ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_KEYS = ["source_system_name", "symbol_code"]

# Serving intervals: label and length in seconds.
SERVING_INTERVALS = [("1_second", 1), ("1_minute", 60), ("1_hour", 3600)]

BAR_COLUMNS = [
    "source_system_name", "symbol_code", "bar_start_time", "bar_end_time", "open", "high", "low", "close",
    "volume", "tick_count", "open_interest", "open_interest_unit", "ingestion_time",
]


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (microsecond exact)."""
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def _finish(agg: DataFrame, seconds: int) -> DataFrame:
    return agg.select(
        *BAR_KEYS,
        "bar_start_time",
        F.timestamp_micros(F.unix_micros("bar_start_time") + F.lit(seconds * 1_000_000)).alias("bar_end_time"),
        "open", "high", "low", "close",
        F.col("size_sum").try_cast("long").alias("volume"),
        "tick_count",
        F.col("_oi.open_interest").alias("open_interest"),
        F.col("_oi.open_interest_unit").alias("open_interest_unit"),
        "ingestion_time",
        "size_sum",
    )


def bars_from_ticks(ticks: DataFrame, seconds: int) -> DataFrame:
    """Bars of ``seconds`` per source and symbol from (deduplicated) ticks.

    Output has the public bar columns plus ``size_sum``, the exact double sum
    of sizes, so that coarser rollups truncate the true sum.
    """
    order = F.struct("tick_time", "seq")
    oi = F.struct("open_interest", "open_interest_unit")
    agg = ticks.groupBy(*BAR_KEYS, bucket_start(F.col("tick_time"), seconds).alias("bar_start_time")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("size_sum"),
        F.count(F.lit(1)).alias("tick_count"),
        F.max_by(oi, F.when(F.col("open_interest").isNotNull(), order)).alias("_oi"),
        F.max("ingestion_time").alias("ingestion_time"),
    )
    return _finish(agg, seconds)


def rollup_bars(bars: DataFrame, seconds: int, size_col: str = "size_sum") -> DataFrame:
    """Roll bars up to buckets of ``seconds`` without rereading ticks.

    Finer bars never overlap, so ordering them by start time orders their
    ticks: open comes from the first bar, close from the last, and open
    interest from the last bar that has one. ``size_col`` is summed for
    volume: ``size_sum`` for an exact chain, ``volume`` for public bars.
    """
    start = F.col("bar_start_time")
    oi = F.struct("open_interest", "open_interest_unit")
    agg = bars.groupBy(*BAR_KEYS, bucket_start(start, seconds).alias("_start")).agg(
        F.min_by("open", start).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", start).alias("close"),
        F.sum(size_col).cast("double").alias("size_sum"),
        F.sum("tick_count").alias("tick_count"),
        F.max_by(oi, F.when(F.col("open_interest").isNotNull(), start)).alias("_oi"),
        F.max("ingestion_time").alias("ingestion_time"),
    ).withColumnRenamed("_start", "bar_start_time")
    return _finish(agg, seconds)


def serving_bars(ticks: DataFrame, intervals: list[tuple[str, int]] = SERVING_INTERVALS) -> DataFrame:
    """All serving intervals, labelled in ``interval``: the finest from ticks, each next one rolled up."""
    parts = []
    prev = None
    for label, secs in sorted(intervals, key=lambda x: x[1]):
        cur = bars_from_ticks(ticks, secs) if prev is None else rollup_bars(prev, secs)
        parts.append(cur.select(F.lit(label).alias("interval"), *BAR_COLUMNS))
        prev = cur
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def public_bars(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS)
