"""The partner table: clients and suppliers of the firm's own systems under one set of columns."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from quoteloom.operators.lookup import small_side
from quoteloom.operators.mapping import MAPPING, map_to_category
from quoteloom.session import run_dir
from quoteloom.sources import bronze
from quoteloom.sources.tables import table_path

PARTNER = (StructType().add("partner_type", StringType()).add("partner_code", StringType())
           .add("partner_name", StringType()).add("nation_key", StringType()).add("segment", StringType())
           .add("balance", DoubleType()))
FIELDS = [
    ("customer", "partner_type", None, "client"),
    ("customer", "partner_code", "c_custkey", None),
    ("customer", "partner_name", "c_name", None),
    ("customer", "nation_key", "c_nationkey", None),
    ("customer", "segment", "c_mktsegment", None),
    ("customer", "balance", "c_acctbal", None),
    ("supplier", "partner_type", None, "supplier"),
    ("supplier", "partner_code", "s_suppkey", None),
    ("supplier", "partner_name", "s_name", None),
    ("supplier", "nation_key", "s_nationkey", None),
    ("supplier", "balance", "s_acctbal", None),
]
LINEAGE = ["source_table_name", "time_ingested", "platform_worker_name"]


def partner_load(spark: SparkSession, base: str, mapping: DataFrame | None = None, out_dir: str | None = None,
                 ingested_at: dt.datetime | None = None) -> DataFrame:
    """Load every source that ``mapping`` names through an all-text bronze table into the partner table, and read it.

    A rerun into the same ``out_dir`` replaces the table.
    """
    out = out_dir or run_dir(spark, "partner_load")
    mapping = mapping if mapping is not None else spark.createDataFrame(FIELDS, MAPPING)
    fields: dict[str, list] = {}
    for row in mapping.collect():  # a few rows per source
        fields.setdefault(row["source_table"], []).append(row)
    loaded = []
    for source, of_source in fields.items():
        rows = spark.read.parquet(table_path(base, source))
        text = rows.select([F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns])
        path = f"{out}/bronze/{source}"
        bronze.add_lineage(text, source, "partner_load", ingested_at).write.mode("overwrite").parquet(path)
        kept = StructType([*PARTNER.fields, *spark.read.parquet(path).select(LINEAGE).schema.fields])
        names = [{"target": c, "source_field": c, "constant": None} for c in LINEAGE]
        loaded.append(map_to_category(spark.read.parquet(path), [*of_source, *names], kept))
    nations = spark.read.parquet(table_path(base, "nation")).select(
        F.col("n_nationkey").cast("string").alias("nation_key"), F.col("n_name").alias("nation"), "n_regionkey")
    regions = spark.read.parquet(table_path(base, "region")).select(
        F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region"))
    places = nations.dropDuplicates(["nation_key"]).join(regions.dropDuplicates(["n_regionkey"]), "n_regionkey", "left")
    partners = reduce(DataFrame.unionByName, loaded).join(small_side(places), "nation_key", "left").select(
        "partner_type", "partner_code", "partner_name", "nation", "region", "segment", "balance", *LINEAGE)
    partners.write.mode("overwrite").parquet(f"{out}/partners")
    return spark.read.schema(partners.schema).parquet(f"{out}/partners")


# Reference SQL (DuckDB dialect, input tables as views under their names).
PARTNER_LOAD_SQL = """
WITH partners AS (
  SELECT 'client' AS partner_type, c_custkey AS code, c_name AS partner_name, c_nationkey AS nation_key,
         c_mktsegment AS segment, c_acctbal AS balance, 'customer' AS source_table_name FROM customer
  UNION ALL
  SELECT 'supplier', s_suppkey, s_name, s_nationkey, NULL, s_acctbal, 'supplier' FROM supplier
)
SELECT partner_type, CAST(code AS VARCHAR) AS partner_code, partner_name, n_name AS nation, r_name AS region, segment,
       balance, source_table_name
FROM partners LEFT JOIN nation ON n_nationkey = nation_key LEFT JOIN region ON r_regionkey = n_regionkey
"""
