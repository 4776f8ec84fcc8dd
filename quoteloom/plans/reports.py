"""Whole-warehouse build and the platform data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.dates import utc_date
from quoteloom.operators import macro, quality, serving
from quoteloom.operators import warehouse as wh
from quoteloom.plans import legacy as legacy_plans
from quoteloom.plans import quality as qplans
from quoteloom.plans import warehouse as w
from quoteloom.session import run_dir
from quoteloom.sources.tables import read_table

def warehouse_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Full rebuild of the warehouse under ``out_dir``; rows per table.

    Silver tables (deduplicated ticks, L2 rows, release fields and the two
    current reference tables) are written first and read back, so each is
    computed once; dimensions come from silver, and facts join the written
    dimensions by broadcast. Facts are partitioned by date key.
    """
    out = out_dir or run_dir(spark, "warehouse")
    written: list[str] = []

    def save(name: str, df: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
        writer = df.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{out}/{name}")
        written.append(name)
        return spark.read.parquet(f"{out}/{name}")

    ticks = save("silver_ticks", serving.dedup_events(read_table(spark, base, "tick_store")))
    l2 = save("silver_l2", legacy_plans.legacy_book_to_l2(spark, base))
    economic = save("silver_economic", macro.release_fields(read_table(spark, base, "macro_reports"))[0])
    symbols = save("derivative_symbols", macro.symbol_current(read_table(spark, base, "symbol_refs")))
    releases = save("economic_data_releases", macro.release_current(read_table(spark, base, "release_refs")))

    bounds = ticks.select(utc_date("tick_time").alias("d")).unionByName(
        economic.select(utc_date("release_time").alias("d"))
    ).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    save("dim_date", wh.dim_date(spark, bounds["lo"], bounds["hi"]))
    instruments = save("dim_instrument", wh.dim_instrument(ticks, l2, symbols))
    sources = save("dim_source_system", wh.dim_source_system(ticks, economic, l2))
    rel_dim = save("dim_release", wh.dim_release(releases))
    intervals = save("dim_interval", wh.dim_interval(spark))

    save("fact_derivatives_tick", wh.fact_derivatives_tick(ticks, instruments, sources), ("date_key",))
    save("fact_derivatives_l2", wh.fact_derivatives_l2(l2, instruments, sources), ("date_key",))
    save("fact_economic_release", wh.fact_economic_release(economic, sources, rel_dim))
    keyed = [(r["interval_key"], r["duration_seconds"]) for r in intervals.collect()]
    candles = save("fact_candles", wh.fact_candles(ticks, instruments, sources, keyed), ("date_key",))
    save("mart_5m_candles", wh.mart_5m_candles(candles, sources, intervals, w.WEB_SOURCE), ("date_key",))

    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in written]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _check(df: DataFrame, check: str, subject, value, threshold: float, passed) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"), subject.cast("string").alias("subject"),
        value.cast("double").alias("value"), F.lit(threshold).cast("double").alias("threshold"),
        passed.alias("passed"),
    )


def quality_report(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """One row per check and subject: counts, loss, latency, throughput, unqualified rows,
    missing values, key repeats, orphans, reference mismatches, feed gaps and macro quarantine."""
    store = read_table(spark, base, "tick_store")
    rows = [
        _check(qplans.ingestion_count(spark, base), "ingestion_count", F.col("table_name"), F.col("rows"), 1, F.col("ok")),
    ]
    loss = qplans.stage_loss(spark, base).agg(F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))
    rows.append(_check(loss, "stage_loss", F.lit("tick_topic->tick_store"), F.col("lost"), 0, F.col("lost") == 0))
    lat = quality.latency_percentiles_approx(store)
    rows.append(_check(lat, "latency_p95_ms", F.col("source_system_name"), F.col("p95_ms"),
                       quality.LATENCY_TARGET_MS, F.col("p95_ms") <= quality.LATENCY_TARGET_MS))
    thr = quality.throughput(store).groupBy("source_system_name").agg(F.max("rows_per_second").alias("peak"))
    rows.append(_check(thr, "peak_rows_per_second", F.col("source_system_name"), F.col("peak"), 0, F.lit(True)))
    summary = quality.quality_summary(store, threshold)
    rows.append(_check(summary, "unqualified_rate", F.col("column_name"), F.col("unqualified_rate"), threshold,
                       F.col("unqualified_rate") <= threshold))
    rows.append(_check(summary, "null_rate", F.col("column_name"), F.col("null_rate"), threshold,
                       F.col("null_rate") <= threshold))
    keys = quality.key_violations(store).agg(F.count_if(F.col("distinct_event_refs") == 1).alias("n"))
    rows.append(_check(keys, "redelivered_keys", F.lit("tick_store"), F.col("n"), 0, F.lit(True)))
    orphans = quality.orphan_ticks(store, read_table(spark, base, "symbol_refs")).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
    rows.append(_check(orphans, "orphan_ticks", F.lit("tick_store->symbol_refs"), F.col("n"), 0, F.col("n") == 0))
    refs = quality.event_ref_audit(store).agg(F.count(F.lit(1)).alias("n"))
    rows.append(_check(refs, "event_ref_mismatch", F.lit("tick_store"), F.col("n"), 0, F.col("n") == 0))
    gaps = qplans.feed_gaps(spark, base).groupBy("connector").agg(F.count(F.lit(1)).alias("n"))
    rows.append(_check(gaps, "feed_gaps", F.col("connector"), F.col("n"), 0, F.col("n") == 0))
    bad = macro.release_fields(read_table(spark, base, "macro_reports"))[1].agg(F.count(F.lit(1)).alias("n"))
    rows.append(_check(bad, "macro_unqualified_fields", F.lit("macro_reports"), F.col("n"), 0, F.col("n") == 0))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
