"""Macro releases: wide reports to typed release fields, freshness, and current references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.parse import plain_decimal, utc_text_timestamp
from quoteloom.functions.refs import economic_event_ref

# The wide value columns of a report, each becoming one release field.
RELEASE_FIELDS = ["actual", "consensus", "previous", "revised"]

ECONOMIC_COLUMNS = [
    "source_system_name", "component_instance_name", "ingestion_time", "publisher_code", "release_code",
    "release_time", "release_field", "release_field_value", "release_field_value_unit", "event_ref",
]


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Reports once per report_id, with parsed ``_ingestion`` and ``_release`` times (null when unparsable)."""
    once = reports.dropDuplicates(["report_id"])
    return once.withColumns({
        "_ingestion": utc_text_timestamp(F.col("ingestion_time")),
        "_release": utc_text_timestamp(F.col("release_time")),
    })


def release_fields(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wide reports to ``(fields, quarantine)``, one typed row per report and field.

    A report whose release or ingestion time does not parse quarantines all
    its fields; a value that is not a plain decimal quarantines that field.
    Corrected reissues replace earlier values: per source, release code,
    release time and field the latest ingestion wins, ties by larger report_id.
    """
    p = parsed_reports(reports)
    long = p.unpivot(
        ["report_id", "source_system_name", "component_instance_name", "publisher_code", "release_code",
         "value_unit", "_ingestion", "_release", "ingestion_time", "release_time"],
        RELEASE_FIELDS, "release_field", "value_text",
    )
    value = plain_decimal(F.col("value_text"))
    staged = long.withColumn("_value", value).withColumn(
        "reason",
        F.when(F.col("_release").isNull(), F.lit("bad_release_time"))
        .when(F.col("_ingestion").isNull(), F.lit("bad_ingestion_time"))
        .when(F.col("value_text").isNull(), F.lit("null_value"))
        .when(F.col("_value").isNull(), F.lit("bad_value")),
    )
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "report_id", "source_system_name", "release_code", "release_time", "release_field", "value_text", "reason"
    )
    good = staged.where(F.col("reason").isNull()).select(
        "report_id", "source_system_name", "component_instance_name",
        F.col("_ingestion").alias("ingestion_time"), "publisher_code", "release_code",
        F.col("_release").alias("release_time"), "release_field",
        F.col("_value").alias("release_field_value"), F.col("value_unit").alias("release_field_value_unit"),
    )
    keys = ["source_system_name", "release_code", "release_time", "release_field"]
    cols = [c for c in good.columns]
    latest = good.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("ingestion_time", "report_id")).alias("_r")
    ).select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    out = latest.withColumn("event_ref", economic_event_ref()).select(*ECONOMIC_COLUMNS)
    return out, quarantine


def release_freshness(reports: DataFrame, late_minutes: float = 60.0) -> DataFrame:
    """Per release: first arrival, delay in minutes, late flag and number of (corrected) reports."""
    p = parsed_reports(reports).where(F.col("_ingestion").isNotNull() & F.col("_release").isNotNull())
    agg = p.groupBy("source_system_name", "release_code", F.col("_release").alias("release_time")).agg(
        F.min("_ingestion").alias("first_ingestion_time"),
        F.count_distinct("report_id").alias("reports"),
    )
    delay = (F.unix_micros("first_ingestion_time") - F.unix_micros("release_time")) / F.lit(60_000_000.0)
    return agg.select(
        "source_system_name", "release_code", "release_time", "first_ingestion_time",
        delay.alias("delay_minutes"), (delay > late_minutes).alias("late"), "reports",
    )


def _latest(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    cols = rows.columns
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def symbol_current(symbol_refs: DataFrame) -> DataFrame:
    """Current symbol reference per source and symbol: latest ingestion, then greatest tick size and texts."""
    return _latest(
        symbol_refs, ["source_system_name", "symbol_code"],
        ["ingestion_time", "tick_size", "underlying", "price_unit", "contract_unit"],
    )


def release_current(release_refs: DataFrame) -> DataFrame:
    """Current release reference per source, publisher and code; null release times rank lowest."""
    rt = F.coalesce(F.unix_micros("release_time"), F.lit(-(2 ** 63)))
    return _latest(
        release_refs, ["source_system_name", "publisher_code", "release_code"],
        [F.col("ingestion_time"), rt, F.col("release_frequency"), F.col("release_content")],
    )
