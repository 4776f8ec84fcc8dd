"""Legacy feed: request-id resolution, feed sessions and gating, trade records and ticks.

The legacy connector keeps a state per code and feed (``tick`` or ``l2``):
``INVALID``/``DROPPED`` until a control row sets it. Events of a code count
only while its feed is ``VALID``/``ON``; each change into that state starts a
session (and, for depth, empties the book). Here the control log is data:
the state seen by an event is the latest control row at or before it, found
by an as-of fold (``latest_before``) instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.refs import tick_event_ref
from quoteloom.operators.fill import DEFAULT_BUCKET, latest_before
from quoteloom.operators.lookup import small_side

LEGACY_SOURCE = "interactive_brokers_tws_api"
LEGACY_COMPONENT = "ib_connector_legacy"
LEGACY_EXCHANGE = "NYMEX"
FEEDS = ["tick", "l2"]


def _valid(state: Column, status: Column) -> Column:
    return (state == "VALID") & (status == "ON")


def with_codes(events: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Attach ``code`` by ``req_id``; events of unknown request ids are dropped.

    ``request_ids`` holds at most a few fronts per root, so it is broadcast
    behind a row-count check.
    """
    ids = small_side(request_ids.select("req_id", "code"))
    return events.join(ids, "req_id", "inner")


def feed_states(control: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Control rows of known codes and feeds, with the state they set and its session.

    Columns: code, feed, seq, valid, session (running count of session
    starts), is_start and is_end. The control log is small next to the
    events it gates, so this window per (code, feed) stays cheap.
    """
    codes = small_side(request_ids.select(F.col("code").alias("symbol_code")).distinct())
    c = control.where(F.col("feed").isin(FEEDS)).join(codes, "symbol_code", "left_semi")
    w = Window.partitionBy("symbol_code", "feed").orderBy("seq")
    valid = _valid(F.col("state"), F.col("status"))
    prev = F.coalesce(F.lag(valid).over(w), F.lit(False))
    staged = c.select(
        F.col("symbol_code").alias("code"), "feed", "seq", valid.alias("valid"),
        (valid & ~prev).alias("is_start"), (~valid & prev).alias("is_end"),
    )
    running = Window.partitionBy("code", "feed").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn("session", F.sum(F.col("is_start").cast("int")).over(running))


def feed_sessions_table(states: DataFrame) -> DataFrame:
    """One row per session: code, feed, session, start_seq and end_seq (null while open)."""
    starts = states.where("is_start").select("code", "feed", "session", F.col("seq").alias("start_seq"))
    ends = states.where("is_end").select("code", "feed", "session", F.col("seq").alias("end_seq"))
    return starts.join(ends, ["code", "feed", "session"], "left")


def gate(events: DataFrame, states: DataFrame, feed: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Events (with code and seq) seen while the code's ``feed`` was VALID/ON, with their session.

    Events before any control row of their code are dropped.
    """
    ctl = states.where(F.col("feed") == feed).select("code", "seq", "valid", "session")
    tagged = latest_before(events, ctl, ["code"], "seq", ["valid", "session"], bucket_size)
    return tagged.where(F.coalesce(F.col("asof_valid"), F.lit(False))).withColumnRenamed(
        "asof_session", "session"
    ).drop("asof_valid")


def feed_sessions(
    control: DataFrame, request_ids: DataFrame, trades: DataFrame, depth: DataFrame,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Each session per code and feed with the number of events it carried, rejected ones included."""
    states = feed_states(control, request_ids)
    sessions = feed_sessions_table(states)
    counts = []
    for feed, ev in (("tick", trades), ("l2", depth)):
        e = with_codes(ev.select("seq", "req_id"), request_ids)
        counts.append(gate(e, states, feed, bucket_size).groupBy("code", "session").count()
                      .withColumn("feed", F.lit(feed)))
    n = counts[0].unionByName(counts[1])
    out = sessions.join(n, ["code", "feed", "session"], "left")
    return out.select(
        "code", "feed", F.col("session").cast("int"), "start_seq", "end_seq",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("events"),
    )


# --- trades -------------------------------------------------------------------------


def trade_records(gated: DataFrame) -> DataFrame:
    """Legacy trade record shape. The ``last_was_above_tick`` flag really carries ``unreported``."""
    return gated.select(
        "seq",
        F.lit("tickLast").alias("type"),
        F.col("code").alias("trading_symbol"),
        F.col("received_at").alias("extraction_time"),
        F.lit(LEGACY_SOURCE).alias("source_system"),
        "req_id",
        "tick_type",
        F.col("time").alias("ib_time"),
        "price",
        F.coalesce(F.col("size"), F.lit("0")).alias("size"),
        F.coalesce(F.col("past_limit"), F.lit(False)).alias("past_limit"),
        F.coalesce(F.col("unreported"), F.lit(False)).alias("last_was_above_tick"),
        F.coalesce(F.col("exchange"), F.lit("")).alias("exchange"),
        F.coalesce(F.col("special_conditions"), F.lit("")).alias("special_conditions"),
    )


def legacy_trade_feed(
    trades: DataFrame, control: DataFrame, request_ids: DataFrame, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Gated legacy trades as trade records."""
    states = feed_states(control, request_ids)
    gated = gate(with_codes(trades, request_ids), states, "tick", bucket_size)
    return trade_records(gated)


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def trades_to_ticks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trade records to ``(ticks, quarantine)``; a size that is not a non-negative decimal is quarantined."""
    size = F.when(F.col("size").rlike(_DECIMAL), F.col("size").try_cast("double"))
    staged = records.withColumn("_size", size)
    bad = staged.where(F.col("_size").isNull() | (F.col("_size") < 0)).select(
        "seq", "trading_symbol", "size", F.lit("bad_size").alias("reason")
    )
    good = staged.where(F.col("_size") >= 0)
    ticks = good.select(
        "seq",
        F.lit(LEGACY_SOURCE).alias("source_system_name"),
        F.lit(LEGACY_COMPONENT).alias("component_instance_name"),
        F.col("extraction_time").alias("ingestion_time"),
        F.lit(LEGACY_EXCHANGE).alias("exchange_code"),
        F.col("trading_symbol").alias("symbol_code"),
        F.lit("futures").alias("symbol_type"),
        "price",
        F.lit("1_USdollar").alias("price_unit"),
        F.col("_size").alias("size"),
        F.lit("1_contract").alias("size_unit"),
        F.timestamp_seconds("ib_time").alias("tick_time"),
    )
    ticks = ticks.select(
        "seq", "source_system_name", "component_instance_name", "ingestion_time", "exchange_code",
        "symbol_code", "symbol_type", "price", "price_unit", "size", "size_unit", "tick_time",
        tick_event_ref().alias("event_ref"),
        F.lit(None).cast("long").alias("open_interest"),
        F.lit(None).cast("string").alias("open_interest_unit"),
    )
    return ticks, bad
