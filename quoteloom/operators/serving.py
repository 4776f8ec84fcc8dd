"""Serving views over the stored ticks: dedup, latest trade, recent ticks, range scans, topic tails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_events(rows: DataFrame, key: str = "event_ref") -> DataFrame:
    """One row per event reference: the earliest ingestion, then the smallest seq.

    Redeliveries, standby replicas and twice-appended batches share a
    reference. This is a grouped ``min_by`` rather than a ranking window, so
    partial aggregation collapses a hot group of copies before the shuffle.
    """
    cols = rows.columns
    best = rows.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct("ingestion_time", "seq")).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def trades_latest(ticks: DataFrame, keys: tuple[str, ...] = ("source_system_name", "symbol_code")) -> DataFrame:
    """Latest trade per source and symbol by ``(tick_time, seq)``.

    Ordering by tick time, not by storage, means a late-stored older trade
    never replaces a newer one.
    """
    cols = ticks.columns
    best = ticks.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("tick_time", "seq")).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def recent_ticks(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent ticks by ``(tick_time, seq)`` descending, numbered by ``position``.

    A top-k: Spark keeps ``n`` rows per task and merges them, with no global sort.
    """
    order = [F.col("tick_time").desc(), F.col("seq").desc()]
    top = ticks.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *ticks.columns)


def symbol_range_scan(
    ticks: DataFrame,
    symbols: list[str],
    start: dt.datetime,
    end: dt.datetime,
    date_col: str | None = "event_date",
) -> DataFrame:
    """Ticks of ``symbols`` with ``start <= tick_time <= end``.

    Both predicates reach the Parquet scan. On a store partitioned by event
    date, a derived date predicate also prunes partitions, because Spark does
    not infer one from a timestamp filter.
    """
    cond = F.col("symbol_code").isin(symbols) & F.col("tick_time").between(F.lit(start), F.lit(end))
    if date_col and date_col in ticks.columns:
        days = [(t.astimezone(dt.timezone.utc) if t.tzinfo else t).date() for t in (start, end)]
        cond = cond & F.col(date_col).between(*map(F.lit, days))
    return ticks.where(cond)


def topic_tail(envelope: DataFrame, n: int = 10) -> DataFrame:
    """Last ``n`` messages of each topic partition, ``depth`` 1 being the highest offset.

    ``row_number() <= n`` is planned as a per-task group limit before the
    shuffle, so each partition ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy("topic", "partition").orderBy(F.col("offset").desc())
    ranked = envelope.withColumn("depth", F.row_number().over(w)).where(F.col("depth") <= n)
    return ranked.select("topic", "partition", "offset", F.col("depth").cast("int"), "key", "value", "timestamp")
