"""Jobs that keep written tables complete and correct: late ticks, lost ticks, reloads, category tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from quoteloom import schemas
from quoteloom.functions.dates import utc_date
from quoteloom.operators import bars, macro, serving
from quoteloom.plans.analytics import bollinger_bands
from quoteloom.plans.legacy import legacy_book_to_l2
from quoteloom.plans.storage import topic_to_store
from quoteloom.plans.warehouse import macro_release_load, release_current, symbol_current
from quoteloom.session import run_dir
from quoteloom.sources import bronze, store
from quoteloom.sources.tables import read_table

BAR_KEYS = ["source_system_name", "symbol_code", "bar_start_time"]
LATENESS = dt.timedelta(minutes=30)


def _minute_bars(ticks: DataFrame) -> DataFrame:
    minutes = bars.public_bars(bars.bars_from_ticks(serving.dedup_events(ticks), 60))
    return minutes.withColumn("bar_date", utc_date("bar_start_time"))


def _is_late(lateness: dt.timedelta):
    closed = F.unix_micros(bars.bucket_start(F.col("tick_time"), 60)) + F.lit(60_000_000) + F.lit(
        lateness // dt.timedelta(microseconds=1))
    return F.unix_micros("store_time") >= closed


def correct_bars(ticks: DataFrame, bar_dir: str, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Bring the served one-minute bars in ``bar_dir`` up to date with late ticks; one row per corrected bar.

    Only the dates that hold late ticks are computed again, and only those with a
    changed bar are written. An event's copies share its tick time, so a date's bars depend on no other date.
    """
    spark = ticks.sparkSession
    day = utc_date("tick_time")
    late_days = [r[0] for r in ticks.where(_is_late(lateness)).select(day).distinct().collect()]  # at most one a day
    final = _minute_bars(ticks.where(day.isin(late_days)))
    served = store.read_existing(spark, bar_dir, final.schema).where(F.col("bar_date").isin(late_days))
    values = [c for c in final.columns if c not in (*BAR_KEYS, "bar_date")]
    old = served.select(*BAR_KEYS, F.struct(*values).alias("old"))
    both = final.join(old, BAR_KEYS, "left").where(~F.struct(*values).eqNullSafe(F.col("old")))
    corrections = both.select(
        *BAR_KEYS, "bar_end_time", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("correction"),
        F.col("old.close").alias("served_close"), F.col("old.volume").alias("served_volume"),
        *[c for c in values if c != "bar_end_time"], "bar_date").checkpoint()
    changed = [r[0] for r in corrections.select("bar_date").distinct().collect()]
    if changed:
        rows = final.where(F.col("bar_date").isin(changed)).hint("rebalance", "bar_date")
        store.overwrite_partitions(rows, bar_dir, ["bar_date"])
    return corrections.drop("bar_date")


def bars_correction(spark: SparkSession, base: str, bar_dir: str | None = None) -> DataFrame:
    """Corrections of the one-minute bars after late ticks. Without a bar table, one is served from the ticks in time."""
    ticks = read_table(spark, base, "tick_store")
    if not bar_dir:
        bar_dir = f"{run_dir(spark, 'bars_correction')}/bars"
        in_time = _minute_bars(ticks.where(~_is_late(LATENESS)))
        store.overwrite_partitions(in_time.hint("rebalance", "bar_date"), bar_dir, ["bar_date"])
    return correct_bars(ticks, bar_dir)


def store_backfill(spark: SparkSession, base: str, restored_dir: str | None = None) -> DataFrame:
    """Append buffered ticks that the store lacks to a date-partitioned table beside it; the rows restored.

    Events that an earlier run restored there are not lost any more.
    """
    path = restored_dir or f"{run_dir(spark, 'store_backfill')}/tick_store"
    buffered = topic_to_store(spark, base)
    columns = buffered.columns
    schema = StructType([*buffered.schema.fields, StructField("event_date", DateType())])
    # The buffer holds a day, the store everything: the smaller side is reduced to one row per event first.
    order = F.struct("store_time", "topic_partition", "topic_offset")
    first = buffered.groupBy("event_ref").agg(F.min_by(F.struct(*columns), order).alias("r")).select("r.*")
    stored = read_table(spark, base, "tick_store").select("event_ref").unionByName(
        store.read_existing(spark, path, schema).select("event_ref"))
    missing = first.join(stored, "event_ref", "left_anti").select(*columns).checkpoint()
    dated = store.store_layout(missing, tiebreak="topic_offset")
    store.write_partitioned(dated, path, ["event_date"])
    return missing


# Category tables: time column, identifier column and what orders rows of one time.
CATEGORIES = {
    "derivatives_tick_market_data": ("tick_time", "symbol_code", "seq"),
    "derivatives_l2_market_data": ("l2_time", "symbol_code", "seq"),
    "indicators": ("market_event_time", "symbol_code", "category_schema_ref"),
    "numeric_economic_data": ("release_time", "release_code", "event_ref"),
}


def category_store_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write ticks, order book, indicators and macro releases to the store; rows written per table and event date.

    Tables are partitioned by event date and sorted by source, identifier and time. A rerun replaces partitions.
    """
    out, scratch = out_dir or run_dir(spark, "category_store"), run_dir(spark, "category_rows")

    def computed(name: str, rows: DataFrame) -> DataFrame:
        """``rows``, stored in compressed columns: the layout reads them twice, for its range bounds and to sort them."""
        rows.write.parquet(f"{scratch}/{name}")
        return store.read_partitioned(spark, f"{scratch}/{name}", rows.schema)

    rows = {
        "derivatives_tick_market_data": read_table(spark, base, "tick_store"),
        "derivatives_l2_market_data": computed("books", legacy_book_to_l2(spark, base)),
        "indicators": computed("bands", bollinger_bands(spark, base)),
        "numeric_economic_data": macro_release_load(spark, base),
    }
    written = None
    for name, (time, identifier, tie) in CATEGORIES.items():
        laid_out = store.store_layout(rows[name], time, ("source_system_name", identifier), tie)
        store.overwrite_partitions(laid_out, f"{out}/{name}", ["event_date"])
        table = store.read_partitioned(spark, f"{out}/{name}", laid_out.schema)
        part = table.groupBy(F.lit(name).alias("table_name"), "event_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(identifier).alias("identifiers"),
            F.min(time).alias("first_event_time"), F.max(time).alias("last_event_time"))
        written = part if written is None else written.unionByName(part)
    return written


def data_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """What analysts can query: content, time range and volume per event table, source and identifier."""
    tables = {
        "derivatives_tick_market_data": serving.dedup_events(read_table(spark, base, "tick_store")),
        "derivatives_l2_market_data": legacy_book_to_l2(spark, base),
        "numeric_economic_data": macro_release_load(spark, base),
    }
    daily = None
    for name, rows in tables.items():
        time, identifier, _ = CATEGORIES[name]
        part = rows.groupBy(F.lit(name).alias("table_name"), "source_system_name",
                            F.col(identifier).alias("identifier"), utc_date(time).alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last"))
        daily = part if daily is None else daily.unionByName(part)
    keys = ["table_name", "source_system_name", "identifier"]
    found = daily.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.min("first").alias("first_event_time"), F.max("last").alias("last_event_time"),
        F.count(F.lit(1)).alias("active_days"))
    of_release = F.col("table_name") == "numeric_economic_data"
    symbols = symbol_current(spark, base).select(
        F.lit(False).alias("_release"), "source_system_name", F.col("symbol_code").alias("identifier"),
        F.col("underlying").alias("content"))
    releases = release_current(spark, base).groupBy(
        F.lit(True).alias("_release"), "source_system_name", F.col("release_code").alias("identifier")).agg(
        F.max("release_content").alias("content"))
    contents = symbols.unionByName(releases)
    return found.withColumn("_release", of_release).join(
        contents, ["_release", "source_system_name", "identifier"], "left").select(
        *keys, "content", "rows", "first_event_time", "last_event_time", "active_days")


def macro_reload(spark: SparkSession, base: str, out_dir: str | None = None,
                 ingested_at: dt.datetime | None = None) -> DataFrame:
    """Load the macro reports through bronze and quarantine into the release table, and read that table.

    ``bronze`` holds the reports as text with lineage, ``quarantine`` the fields that do not
    qualify, ``releases`` the typed fields by source and month. Only partitions with loaded
    releases are replaced, so ``macro_reports`` must hold all reports of each month it touches.
    """
    out = out_dir or run_dir(spark, "macro_reload")
    reports = read_table(spark, base, "macro_reports")
    text = reports.select([F.col(c).cast("string").alias(c) for c in reports.columns])
    bronze.add_lineage(text, "macro_reports", "macro_reload", ingested_at).write.mode("overwrite").parquet(f"{out}/bronze")
    loaded = spark.read.parquet(f"{out}/bronze").select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in reports.schema.fields])
    fields, bad = macro.release_fields(loaded)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    dated = fields.withColumns({"source": F.col("source_system_name"),
                                "month": F.date_format(utc_date("release_time"), "yyyy-MM")})
    store.overwrite_partitions(dated.hint("rebalance", "source", "month"), f"{out}/releases", ["source", "month"])
    schema = StructType([*fields.schema.fields, StructField("source", StringType()), StructField("month", StringType())])
    return store.read_partitioned(spark, f"{out}/releases", schema).select(*fields.columns)


# Reference SQL (DuckDB dialect, input tables as views under their names).

_MINUTE_BARS_SQL = """
  SELECT source_system_name, symbol_code, make_timestamptz(start_us) AS bar_start_time,
         make_timestamptz(start_us + 60000000) AS bar_end_time, first(price ORDER BY tick_time, seq) AS open,
         max(price) AS high, min(price) AS low, last(price ORDER BY tick_time, seq) AS close,
         CAST(trunc(sum(size)) AS BIGINT) AS volume, count(*) AS tick_count,
         last(open_interest ORDER BY tick_time, seq) FILTER (WHERE open_interest IS NOT NULL) AS open_interest,
         last(open_interest_unit ORDER BY tick_time, seq) FILTER (WHERE open_interest IS NOT NULL) AS open_interest_unit,
         max(ingestion_time) AS ingestion_time
  FROM (SELECT *, epoch_us(tick_time) // 60000000 * 60000000 AS start_us FROM tick_store
        WHERE {condition} QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY ingestion_time, seq) = 1)
  GROUP BY source_system_name, symbol_code, start_us
"""

BARS_CORRECTION_SQL = f"""
WITH final AS ({_MINUTE_BARS_SQL.format(condition="true")}),
served AS ({_MINUTE_BARS_SQL.format(
    condition="epoch_us(store_time) < epoch_us(tick_time) // 60000000 * 60000000 + 31 * 60000000")})
SELECT f.source_system_name, f.symbol_code, f.bar_start_time, f.bar_end_time,
       CASE WHEN s.symbol_code IS NULL THEN 'added' ELSE 'changed' END AS correction,
       s.close AS served_close, s.volume AS served_volume, f.open, f.high, f.low, f.close, f.volume, f.tick_count,
       f.open_interest, f.open_interest_unit, f.ingestion_time
FROM final f LEFT JOIN served s USING (source_system_name, symbol_code, bar_start_time)
WHERE s IS DISTINCT FROM f
"""
