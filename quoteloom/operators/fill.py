"""Forward fill in arrival order that scales past one task per key.

A plain ``last(ignorenulls) OVER (PARTITION BY key ORDER BY seq)`` puts every
row of a key into one task. Market data has few keys (a handful of live
contracts), and one contract can hold a third of all rows, so the fill is
done in two levels instead:

1. rows are cut into buckets of consecutive ``seq`` values and filled within
   ``(key, bucket)`` by a window, which spreads a hot key over many tasks;
2. each bucket's last non-null values form a small summary table (keys x
   buckets), whose running fill gives each bucket its carry-in values;
3. a value missing within its bucket takes the carry-in.

The result equals the one-level fill exactly for any bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of consecutive seq values per bucket. Large enough that the summary
# table stays tiny, small enough that a hot key spreads over many tasks.
DEFAULT_BUCKET = 1 << 20


def seq_bucket(seq: Column, bucket_size: int) -> Column:
    return F.floor(seq / F.lit(bucket_size)).cast("long")


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket_size: int = DEFAULT_BUCKET,
    prefix: str = "filled_",
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``prefix + v``: the last non-null ``v`` at or before each row, per ``keys`` in ``order``.

    ``order`` must be a numeric column, unique within a key apart from exact
    copies of a row. With ``drop_repeats``, such copies (same key and order
    value) are dropped after filling; copies carry equal values, so this is
    the same as deduplicating first, but shares the fill's single sort.
    """
    b = "_fill_bucket"
    df = df.withColumn(b, seq_bucket(F.col(order), bucket_size))
    w = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(*keys, b).orderBy(order)
    within = df.select(
        "*",
        *[F.last(v, ignorenulls=True).over(w).alias(f"_in_{v}") for v in values],
        *([F.coalesce(F.lag(order).over(ordered) == F.col(order), F.lit(False)).alias("_in_repeat")] if drop_repeats else []),
    )
    if drop_repeats:
        within = within.where(~F.col("_in_repeat"))
    summary = df.groupBy(*keys, b).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_last_{v}") for v in values]
    )
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, b, *[F.last(f"_last_{v}", ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values]
    )
    out = within.join(carry, [*keys, b], "left")
    return out.select(
        *[c for c in within.columns if not c.startswith("_in_") and c != b],
        *[F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")).alias(prefix + v) for v in values],
    )


def latest_before(
    events: DataFrame,
    control: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """As-of join: each event gets ``values`` of the latest control row of its key at or before it.

    ``events`` and ``control`` share ``keys`` and one ``order`` sequence.
    Control rows are folded into the event stream and carried forward, so
    there is no range join and no candidate pairs. Columns of ``values`` come
    back on the events as ``asof_<v>`` (null when no earlier control row).
    """
    tag = "_asof_is_event"
    ev = events.withColumn(tag, F.lit(True))
    for v in values:
        ev = ev.withColumn(f"_ctl_{v}", F.lit(None).cast(control.schema[v].dataType))
    ctl = control.select(
        *keys, order, *[F.col(v).alias(f"_ctl_{v}") for v in values]
    ).withColumn(tag, F.lit(False))
    merged = ev.unionByName(ctl, allowMissingColumns=True)
    filled = carry_forward(merged, keys, order, [f"_ctl_{v}" for v in values], bucket_size, prefix="asof")
    renamed = filled.where(F.col(tag)).select(
        *events.columns, *[F.col(f"asof_ctl_{v}").alias(f"asof_{v}") for v in values]
    )
    return renamed


def number_rows(
    df: DataFrame, keys: list[str], bucket: Column, order: list[str], name: str = "row_index"
) -> DataFrame:
    """Number rows 1, 2, ... per ``keys`` in ``(bucket, *order)`` order, without one task per key.

    ``bucket`` must not decrease along the order (an hour of the event time,
    a seq range, ...). Rows are numbered within ``(keys, bucket)`` by a
    window, and each bucket is offset by the row counts of the earlier
    buckets of its key, taken from a small per-bucket count table.
    """
    b = "_num_bucket"
    staged = df.withColumn(b, bucket)
    counts = staged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, b).orderBy(*order)
    numbered = staged.withColumn("_local", F.row_number().over(within))
    return numbered.join(offsets, [*keys, b]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name)
    )


def rolling_chunks(
    df: DataFrame, keys: list[str], index: str, lookback: int, chunk_rows: int = 1 << 18
) -> DataFrame:
    """Cut each key's numbered rows into chunks, copying the last ``lookback`` rows of a chunk into the next.

    A window ``rowsBetween(-lookback, 0)`` partitioned by ``(keys, chunk)``
    then sees every row's full frame, so a long key spreads over many tasks.
    Copied rows carry ``halo = true`` and must be dropped after the window.
    """
    if chunk_rows <= lookback:
        raise ValueError("chunk_rows must exceed lookback")
    pos = F.col(index) - 1
    home = df.withColumns({"chunk": F.floor(pos / chunk_rows).cast("long"), "halo": F.lit(False)})
    tail = (pos % chunk_rows) >= (chunk_rows - lookback)
    copies = df.where(tail).withColumns({"chunk": F.floor(pos / chunk_rows).cast("long") + 1, "halo": F.lit(True)})
    return home.unionByName(copies)
