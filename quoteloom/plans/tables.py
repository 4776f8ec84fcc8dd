"""Jobs that write the tables of the tick path and read their result back.

Rows that qualify and rows that do not are written in one pass over the input, as
tables beside each other below ``out_dir`` (without one, a fresh folder). A rerun
into the same folder replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.operators import analytics, bars, contracts, legacy, quality, serving, ticks
from quoteloom.plans.analytics import minute_returns
from quoteloom.plans.legacy import legacy_trade_feed
from quoteloom.plans.storage import topic_messages
from quoteloom.session import run_dir
from quoteloom.sources import store, topic_log
from quoteloom.sources.tables import read_table


def frames_to_ticks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Raw broker frames to the table ``ticks`` by event date; frames without a valid tick to ``quarantine``."""
    out = out_dir or run_dir(spark, "frames_to_ticks")
    universe = contracts.symbol_universe(read_table(spark, base, "contract_listings"))
    frames = ticks.route_frames(read_table(spark, base, "broker_frames")).where("kind = 'tick'")
    known, unknown = ticks.resolve_frames(frames, universe)
    judged = ticks.judge_ticks(ticks.fill_tick_state(known))
    good = F.col("reason").isNull()
    # Each table's own columns are empty in the rows of the other, and take no space there.
    made = judged.select("seq", *[F.when(good, F.col(c)).alias(c) for c in ticks.TICK_COLUMNS[1:]],
                         *[F.when(~good, F.col(c)).alias(c) for c in ticks.QUARANTINE_COLUMNS[1:]])
    rows = made.unionByName(unknown.dropDuplicates(["seq"]), allowMissingColumns=True)
    store.write_tables(rows, out, F.when(good, "ticks").otherwise("quarantine"), "tick_time")
    return store.read_written(spark, out, "ticks", schemas.SEQ_TICK)


def dedup_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One stored tick per event reference, as the table ``silver_ticks`` by event date."""
    out = out_dir or run_dir(spark, "dedup_events")
    rows = serving.dedup_events(read_table(spark, base, "tick_store"))
    store.write_tables(rows, out, F.lit("silver_ticks"), "tick_time")
    return store.read_written(spark, out, "silver_ticks", schemas.TICK_STORE)


def tick_bars(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """OHLCV bars from the deduplicated store, one serving table per interval (``bars_1_minute``, ...)."""
    out = out_dir or run_dir(spark, "tick_bars")
    rows = bars.serving_bars(serving.dedup_events(read_table(spark, base, "tick_store")))
    store.write_tables(rows, out, F.concat(F.lit("bars_"), "interval"))
    return store.read_written(spark, out, "bars_*", rows.schema)


def store_unqualified(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stored ticks by whether they pass every rule: ``tick_store``, and ``tick_store_unqualified`` with the reasons."""
    out = out_dir or run_dir(spark, "store_unqualified")
    rows = read_table(spark, base, "tick_store").withColumn("reasons", quality.tick_rule_failures())
    store.write_tables(rows, out, F.when(F.size("reasons") == 0, "tick_store").otherwise("tick_store_unqualified"))
    return store.read_written(spark, out, "tick_store_unqualified", rows.schema)


def ticks_to_topic(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Canonical ticks as keyed messages, appended to a topic log and read from it. A rerun appends them again."""
    out = out_dir or run_dir(spark, "ticks_to_topic")
    topic_log.append_log(topic_messages(spark, base), out)
    return store.read_partitioned(spark, out, schemas.ENVELOPE).select(schemas.ENVELOPE.fieldNames())


def legacy_trades_to_ticks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Kept legacy trades as ticks; trades whose size is no number go to ``quarantine``."""
    out = out_dir or run_dir(spark, "legacy_trades_to_ticks")
    made, bad = legacy.trades_to_ticks(legacy_trade_feed(spark, base).checkpoint())
    store.write_tables(bad, out, F.lit("quarantine"))
    return made


def pca_features(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the leading three principal components of minute returns, stored beside their loadings."""
    out = out_dir or run_dir(spark, "pca_features")
    scores, loadings = analytics.pca_features(minute_returns(spark, base), 3)
    store.write_tables(loadings, out, F.lit("loadings"))
    store.write_tables(scores, out, F.lit("features"))
    return store.read_written(spark, out, "features", scores.schema)
