"""Loading sources into a common table by a field mapping.

The mapping is a table: each row names a source table, a target column, and either
the source field or the constant that fills it. A further source needs further rows
only. Target columns that a source has no row for are null, and so are values
that cannot be read as the target's type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAPPING = "source_table string, target string, source_field string, constant string"


def map_to_category(rows: DataFrame, fields: Iterable[Row], schema: StructType) -> DataFrame:
    """The rows of one source as the columns of ``schema``; ``fields`` are that source's rows of the mapping."""
    by_target = {f["target"]: f for f in fields}
    unknown = by_target.keys() - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"mapping fills columns that the target lacks: {sorted(unknown)}")

    def value(column):
        field = by_target.get(column.name)
        if field is None:
            filled = F.lit(None)
        elif field["source_field"] is not None:
            filled = F.col("`" + field["source_field"].replace("`", "``") + "`")
        else:
            filled = F.lit(field["constant"])
        return filled.cast("string").try_cast(column.dataType).alias(column.name)

    return rows.select(*map(value, schema))
