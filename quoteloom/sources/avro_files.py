"""Category rows as Avro files, readable under a newer or an older schema.

Every field may be null and defaults to null. So rows written before a field was
added read with null there, and fields that the reader does not know are skipped.
Timestamps are kept as epoch milliseconds; what is finer is cut off.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampType,
)

# The class behind Spark's "avro" format, which has that short name only with the Avro package's service file.
FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
TYPES: dict[type[DataType], object] = {
    StringType: "string", DoubleType: "double", LongType: "long", IntegerType: "int", BooleanType: "boolean",
    BinaryType: "bytes", TimestampType: {"type": "long", "logicalType": "timestamp-millis"},
}


def avro_schema(schema: StructType, name: str) -> str:
    """The Avro record schema of flat rows."""
    fields = [{"name": f.name, "type": ["null", TYPES[type(f.dataType)]], "default": None} for f in schema]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def write_avro(rows: DataFrame, path: str, name: str, mode: str = "append") -> None:
    """Write rows below ``path`` as records called ``name``."""
    cut = [F.timestamp_millis(F.unix_millis(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
           else F.col(f.name) for f in rows.schema]
    rows.select(cut).write.format(FORMAT).mode(mode).option("avroSchema", avro_schema(rows.schema, name)).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Records called ``name`` below ``path`` under ``schema``, whatever version they were written with."""
    return spark.read.format(FORMAT).option("avroSchema", avro_schema(schema, name)).load(path)
