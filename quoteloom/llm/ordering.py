"""Row numbers and running totals over a whole table, without one task that sees all rows.

Rows are put in the order of a hash of their keys. The leading bits of that
hash cut the order into buckets; totals per bucket give each bucket its
starting value, and a window inside the bucket adds the rest. The result
depends on the rows only, not on how they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading hash bits that name a bucket: 4096 buckets spread one hot group over many tasks.
BUCKET_BITS = 12
HASH, BUCKET, BEFORE = "_order_hash", "_order_bucket", "_before"


def hashed_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Add the order hash of ``keys`` and its bucket."""
    return rows.withColumn(HASH, F.xxhash64(*keys)).withColumn(BUCKET, F.shiftright(HASH, 64 - BUCKET_BITS))


def bucket_offsets(rows: DataFrame, value: Column, group: list[str]) -> DataFrame:
    """Per group and bucket: the total of ``value`` in earlier buckets of the group (``_before``)."""
    sums = rows.groupBy(*group, BUCKET).agg(F.sum(value).alias("_sum"))
    w = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*group, BUCKET, F.coalesce(F.sum("_sum").over(w), F.lit(0)).alias(BEFORE))


def running_total(rows: DataFrame, value: Column, offsets: DataFrame, group: list[str], ties: list[str],
                  name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of the group that come earlier in the hashed order.

    ``offsets`` comes from :func:`bucket_offsets` and may carry further columns per group.
    ``ties`` orders rows of equal hash; rows equal in all of them are interchangeable.
    """
    w = (Window.partitionBy(*group, BUCKET).orderBy(HASH, *ties)
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_inside", F.coalesce(F.sum(value).over(w), F.lit(0)))
    return (inside.join(offsets, [*group, BUCKET])
            .withColumn(name, (F.col(BEFORE) + F.col("_inside")).cast("long"))
            .drop(BEFORE, "_inside", BUCKET, HASH))
