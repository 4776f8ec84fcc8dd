"""Jobs of the web-API tick path and the serving views over the tick store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import bars, contracts, serving, ticks
from quoteloom.sources.tables import read_table


def symbol_universe(spark: SparkSession, base: str) -> DataFrame:
    """The live web-API universe: first seven CL and NG contracts by expiry, with codes."""
    return contracts.symbol_universe(read_table(spark, base, "contract_listings"))


def frame_ticks(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """``(ticks, quarantine)`` from the raw broker frames of ``base``."""
    universe = contracts.symbol_universe(read_table(spark, base, "contract_listings"))
    return ticks.frames_to_ticks(read_table(spark, base, "broker_frames"), universe)


def frames_to_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Canonical tick rows with event references from raw broker frames."""
    return frame_ticks(spark, base)[0]


def frames_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Frames that could not yield a valid tick, with seq and reason."""
    return frame_ticks(spark, base)[1]


CANDLE_COLUMNS = [
    "source_system_name", "symbol_code", "bar_start_time", "bar_end_time", "ingestion_time", "open", "high",
    "low", "close", "volume", "open_interest", "open_interest_unit",
]


def frame_candles_5m(spark: SparkSession, base: str) -> DataFrame:
    """Raw frames -> ticks -> one per event reference -> five-minute OHLCV candles per contract."""
    t = serving.dedup_events(frames_to_ticks(spark, base))
    return bars.bars_from_ticks(t, 300).select(*CANDLE_COLUMNS)


def store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_store")


def dedup_events(spark: SparkSession, base: str) -> DataFrame:
    """The silver tick table: one stored row per event reference."""
    return serving.dedup_events(store(spark, base))


def tick_bars(spark: SparkSession, base: str) -> DataFrame:
    """OHLCV bars at one second, one minute and one hour from the deduplicated store."""
    return bars.serving_bars(serving.dedup_events(store(spark, base))).select(
        "interval", *[c for c in bars.BAR_COLUMNS]
    )


def minute_bars(spark: SparkSession, base: str) -> DataFrame:
    """Public one-minute bars from the deduplicated store."""
    return bars.public_bars(bars.bars_from_ticks(serving.dedup_events(store(spark, base)), 60))


def bars_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One-hour bars rolled up from the public one-minute bars."""
    return bars.public_bars(bars.rollup_bars(minute_bars(spark, base), 3600, size_col="volume"))


def trades_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest stored trade per source and symbol by tick time."""
    return serving.trades_latest(store(spark, base))


def recent_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The ten most recent stored ticks by tick time."""
    return serving.recent_ticks(store(spark, base), 10)


def topic_tail(spark: SparkSession, base: str) -> DataFrame:
    """The last ten messages of each tick topic partition."""
    return serving.topic_tail(read_table(spark, base, "tick_topic"), 10)


# Reference SQL (DuckDB dialect, input tables as views under their names),
# used by the tests as an independent statement of each result.

DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_ref ORDER BY ingestion_time, seq) AS rn FROM tick_store
) WHERE rn = 1
"""

TRADES_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system_name, symbol_code ORDER BY tick_time DESC, seq DESC) AS rn
  FROM tick_store
) WHERE rn = 1
"""

RECENT_TICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tick_time DESC, seq DESC) AS INTEGER) AS position, *
FROM tick_store ORDER BY tick_time DESC, seq DESC LIMIT 10
"""

TOPIC_TAIL_SQL = """
SELECT topic, "partition", "offset", CAST(depth AS INTEGER) AS depth, key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS depth FROM tick_topic
) WHERE depth <= 10
"""

SYMBOL_UNIVERSE_SQL = """
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conid ORDER BY seq) AS r FROM contract_listings
    WHERE root IN ('CL', 'NG')
  ) WHERE r = 1
), eligible AS (
  SELECT * FROM once WHERE regexp_full_match(expiry, '[0-9]{8}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root ORDER BY CAST(expiry AS BIGINT), seq) AS front_rank FROM eligible
)
SELECT conid, root, expiry,
       root || CASE WHEN CAST(substr(expiry, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                    THEN substr('FGHJKMNQUVXZ', CAST(substr(expiry, 5, 2) AS INTEGER), 1) ELSE '' END
            || substr(expiry, 3, 2) AS symbol_code,
       CAST(front_rank AS INTEGER) AS front_rank,
       CAST(row_number() OVER (ORDER BY CAST(expiry AS BIGINT), CASE root WHEN 'CL' THEN 1 ELSE 2 END, seq)
            AS INTEGER) AS universe_order
FROM ranked WHERE front_rank <= 7
"""

TICK_BARS_SQL = """
WITH ticks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_ref ORDER BY ingestion_time, seq) AS rn FROM tick_store
  ) WHERE rn = 1
), sized AS (
  SELECT '1_second' AS "interval", CAST(1 AS BIGINT) AS secs UNION ALL SELECT '1_minute', 60 UNION ALL SELECT '1_hour', 3600
), bucketed AS (
  SELECT s."interval", s.secs, t.*,
         (epoch_us(t.tick_time) // (s.secs * 1000000)) * (s.secs * 1000000) AS start_us
  FROM ticks t, sized s
)
SELECT "interval", source_system_name, symbol_code,
       make_timestamptz(start_us) AS bar_start_time,
       make_timestamptz(start_us + secs * 1000000) AS bar_end_time,
       first(price ORDER BY tick_time, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY tick_time, seq) AS close,
       CAST(trunc(sum(size)) AS BIGINT) AS volume, count(*) AS tick_count,
       last(open_interest ORDER BY tick_time, seq) FILTER (WHERE open_interest IS NOT NULL) AS open_interest,
       last(open_interest_unit ORDER BY tick_time, seq) FILTER (WHERE open_interest IS NOT NULL) AS open_interest_unit,
       max(ingestion_time) AS ingestion_time
FROM bucketed
GROUP BY "interval", secs, source_system_name, symbol_code, start_us
"""
