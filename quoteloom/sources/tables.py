"""Typed readers for the input tables of a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base`` under its declared schema.

    Parquet keeps column pruning and filter pushdown, so callers should only
    select and filter; the scan reads just what the plan needs.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).tick_store`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
