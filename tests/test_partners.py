"""The partner table and field mappings. Rows of the third source are made up for the test."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.operators.mapping import MAPPING, map_to_category
from quoteloom.plans import partners
from tests.compare import assert_same, rows, spark_rows

TABLES = ["customer", "supplier", "nation", "region"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_all_clients_and_suppliers(spark, data_dir, tmp_path, folder):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = rows(con.execute(partners.PARTNER_LOAD_SQL).df())
    for _ in range(2):  # a rerun replaces the table
        got = partners.partner_load(spark, base, out_dir=str(tmp_path))
        assert_same(spark_rows(got.drop("time_ingested", "platform_worker_name")), want)


def test_further_source_needs_mapping_rows_only(spark, tmp_path):
    spark.createDataFrame([(1, "Peru", 7)], "n_nationkey int, n_name string, n_regionkey int").write.parquet(f"{tmp_path}/nation.parquet")
    spark.createDataFrame([(7, "South")], "r_regionkey int, r_name string").write.parquet(f"{tmp_path}/region.parquet")
    brokers = [("b 1", " Ana ", 1, "0.1"), (None, "", None, "n/a"), ("b 1", " Ana ", 1, "0.1")]
    spark.createDataFrame(brokers, "`broker.id` string, name string, land int, fees string").write.parquet(f"{tmp_path}/broker.parquet")
    fields = [("partner_type", None, "broker"), ("partner_code", "broker.id", None), ("partner_name", "name", None),
              ("nation_key", "land", None), ("balance", "fees", None)]
    mapping = spark.createDataFrame([("broker", *f) for f in fields], MAPPING)
    got = partners.partner_load(spark, str(tmp_path), mapping, f"{tmp_path}/out").drop(*partners.LINEAGE).collect()
    ana = ("broker", "b 1", " Ana ", "Peru", "South", None, 0.1)
    assert sorted(map(tuple, got), key=repr) == sorted([ana, ana, ("broker", None, "", None, None, None, None)], key=repr)


def test_mapping_to_an_unknown_column_fails(spark):
    field = {"target": "nmae", "source_field": "id", "constant": None}
    with pytest.raises(ValueError, match="nmae"):
        map_to_category(spark.range(1).select(F.col("id")), [field], StructType().add("name", "string"))
