"""Jobs of the legacy feed: request ids, sessions, trades, books and L2 rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import book, contracts, legacy
from quoteloom.sources.tables import read_table


def legacy_request_ids(spark: SparkSession, base: str) -> DataFrame:
    """The legacy feed's first eight CL and NG contract months with request ids and codes."""
    return contracts.legacy_request_ids(read_table(spark, base, "legacy_listings"))


def feed_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each legacy feed session per code and feed with the events it carried."""
    return legacy.feed_sessions(
        read_table(spark, base, "feed_control"), legacy_request_ids(spark, base),
        read_table(spark, base, "trade_prints"), read_table(spark, base, "depth_updates"),
    )


def legacy_trade_feed(spark: SparkSession, base: str) -> DataFrame:
    """Gated legacy trade callbacks as trade records."""
    return legacy.legacy_trade_feed(
        read_table(spark, base, "trade_prints"), read_table(spark, base, "feed_control"),
        legacy_request_ids(spark, base),
    )


def legacy_trades_to_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Kept legacy trades as canonical tick rows."""
    return legacy.trades_to_ticks(legacy_trade_feed(spark, base))[0]


def _replay(spark: SparkSession, base: str):
    return book.replay(
        read_table(spark, base, "depth_updates"), read_table(spark, base, "feed_control"),
        legacy_request_ids(spark, base),
    )


def legacy_book_feed(spark: SparkSession, base: str) -> DataFrame:
    """Changed book levels of the rebuilt legacy books, in the legacy depth record shape."""
    return _replay(spark, base)[0]


def book_violations(spark: SparkSession, base: str) -> DataFrame:
    """Depth operations the book rejects or that break book order, with a reason."""
    return _replay(spark, base)[1]


def legacy_book_to_l2(spark: SparkSession, base: str) -> DataFrame:
    """Legacy book changes as canonical L2 rows with event references."""
    return book.book_to_l2(legacy_book_feed(spark, base))


def book_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current legacy order book: latest L2 row per level, cleared levels dropped."""
    return book.book_latest(legacy_book_to_l2(spark, base))


def trade_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each legacy trade with the best bid and ask before it and its effective spread."""
    return book.trade_quotes(legacy_trade_feed(spark, base), legacy_book_feed(spark, base),
                             read_table(spark, base, "feed_control"))
