"""Bronze loads: raw CSV or JSON files as all-text tables, and the lineage columns of a load.

A bronze table keeps what the source sent: every value stays its text
(``007`` keeps its zeros, ``1.50`` its trailing zero), nothing is inferred
and no row is dropped. Typing and quality rules run on the silver side,
where unqualified rows are split off with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bronze_load(spark: SparkSession, path: str, fmt: str, header: bool = True) -> DataFrame:
    """Read ``path`` (``csv`` or ``json``) with every value as text.

    CSV columns all come back as strings with no schema inference; a
    malformed line becomes a row of what could be read, never an error.
    JSON primitives (numbers, booleans) are kept as their text; nested
    objects stay structs of text fields.
    """
    if fmt == "csv":
        return (spark.read.option("header", header).option("inferSchema", False).option("mode", "PERMISSIVE")
                .option("multiLine", True).option("escape", '"').csv(path))
    if fmt == "json":
        return spark.read.option("primitivesAsString", True).option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported bronze format: {fmt}")


def add_lineage(rows: DataFrame, source_table: str, worker: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``time_ingested``, ``source_table_name`` and ``platform_worker_name`` to every row.

    ``ingested_at`` fixes the load time (for a reproducible reload);
    otherwise it is the time the query starts, the same for all rows.
    """
    when: Column = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    return rows.withColumns({
        "time_ingested": when,
        "source_table_name": F.lit(source_table),
        "platform_worker_name": F.lit(worker),
    })
