"""Store layouts: date-partitioned sorted tables, idempotent partition overwrite, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.functions.dates import utc_date

# Rows per output file: few large files, each still a manageable task output.
MAX_RECORDS_PER_FILE = 5_000_000


def with_event_date(rows: DataFrame, time_col: str = "tick_time", name: str = "event_date") -> DataFrame:
    """Add the UTC date of ``time_col``."""
    return rows.withColumn(name, utc_date(time_col))


def store_layout(
    rows: DataFrame, time_col: str = "tick_time", sort: tuple[str, ...] = ("source_system_name", "symbol_code"),
    tiebreak: str = "seq",
) -> DataFrame:
    """Rows range-partitioned and sorted by ``(event_date, *sort, time_col, tiebreak)``.

    Range partitioning splits a hot day over several files whose key ranges
    do not overlap, so Parquet min/max statistics skip whole files and row
    groups for symbol and time predicates.
    """
    dated = with_event_date(rows, time_col)
    keys = ["event_date", *sort, time_col, tiebreak]
    return dated.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(rows: DataFrame, path: str, partition_by: list[str], mode: str = "append") -> None:
    """Write Parquet files partitioned by ``partition_by``."""
    (rows.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``rows``; others stay untouched.

    Rerunning with the same rows gives the same table. The input must hold
    each touched partition completely.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table under an explicit schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one where nothing was written yet."""
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_tables(rows: DataFrame, path: str, table: Column, time_col: str | None = None) -> None:
    """Write rows in one pass to the tables that ``table`` names, each in a folder of its own below ``path``.

    With ``time_col`` the tables are partitioned by event date. Partitions that have rows are replaced.
    """
    named = rows.withColumn("table", table)
    parts = ["table"]
    if time_col:
        named, parts = with_event_date(named, time_col), [*parts, "event_date"]
    overwrite_partitions(named.hint("rebalance", *parts), path, parts)


def read_written(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """A table that :func:`write_tables` wrote; ``table`` may be a pattern. Empty where it got no rows."""
    return read_existing(spark, f"{path}/table={table}", schema).select(schema.fieldNames())


def retention_split(rows: DataFrame, as_of: dt.datetime, keep: dt.timedelta, time_col: str = "tick_time"):
    """``(hot, expired)``: expired rows are older than ``as_of - keep``; rows without a time stay hot."""
    expired = F.coalesce(F.col(time_col) < F.lit(as_of - keep), F.lit(False))
    return rows.where(~expired), rows.where(expired)
