"""Legacy order books rebuilt from depth operations.

Each side of a book has ``DEPTH`` levels of (price, size, time); an empty
level is (0, 0, 0). Operation 1 overwrites a level and emits it. Operation 0
shifts the levels from its position one down (dropping the last) and writes
the new level; operation 2 shifts the deeper levels up and empties the last.
After 0 or 2, asks must not fall and bids must not rise between adjacent
non-zero levels, and no non-zero price may follow a zero; a broken order
keeps the shift but emits nothing. Otherwise levels ``position..DEPTH-1``
are emitted. Operations with bad arguments change nothing.

The book is a sequential fold, which no window function can express. The
two sides never interact and every feed session starts empty, so the fold
runs independently per (code, session, side). One code can still carry a
large share of all operations, so a key's operations are also cut into
chunks of consecutive seq values. What an operation does to the levels
never depends on their contents (only what it emits does), so a chunk's
whole effect is a slot map: each level after the chunk is either a level
from before it or a value the chunk wrote. The fold runs in three steps:

1. each chunk folds into its slot map, all chunks in parallel;
2. per key, the slot maps of its chunks (a small table) are composed in
   order, giving the book at the start of every chunk;
3. each chunk is replayed from its starting book, in parallel, emitting
   the changed levels and the order violations.

Steps 1 and 3 hash-partition on (code, session, side, chunk), sort by seq
within partitions and stream through the sorted Arrow batches with
``mapInPandas``, carrying only the current book, so memory stays at one
book however long a chunk is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from quoteloom.functions.refs import l2_event_ref
from quoteloom.operators.fill import DEFAULT_BUCKET, latest_before
from quoteloom.operators.legacy import LEGACY_COMPONENT, LEGACY_EXCHANGE, LEGACY_SOURCE, feed_states, gate, with_codes

DEPTH = 12
INSERT, UPDATE, DELETE = 0, 1, 2
ASK, BID = 0, 1


# --- the step function, shared by batch and streaming ---------------------------


def new_side(depth: int = DEPTH) -> list[list[float]]:
    """An empty side: parallel lists of prices, sizes and times."""
    return [[0.0] * depth, [0.0] * depth, [0] * depth]


def order_violation(prices: list[float], side: int) -> str | None:
    """``not_monotonic`` or ``hole`` when a side is out of order, else None."""
    towards_worse = 1 if side == ASK else -1
    if any(near and far and (far - near) * towards_worse < 0 for near, far in zip(prices, prices[1:])):
        return "not_monotonic"
    n_filled = len(prices) - prices.count(0)
    return "hole" if any(prices[n_filled:]) else None  # n filled levels must be the first n


def shift_levels(arrays: list[list], op: int, pos: int, values: tuple) -> None:
    """Move one side's parallel level arrays as operation ``op`` at ``pos`` does, in place.

    Update writes ``values`` at ``pos``; insert shifts ``pos..`` one down,
    dropping the last, and writes ``values`` at ``pos``; delete shifts the
    deeper levels up and writes ``values`` (the empty level) last.
    """
    for arr, v in zip(arrays, values):
        depth = len(arr)
        if op == UPDATE:
            arr[pos] = v
        elif op == INSERT:
            arr[pos + 1:] = arr[pos:depth - 1]
            arr[pos] = v
        else:
            arr[pos:depth - 1] = arr[pos + 1:]
            arr[depth - 1] = v


def apply_operation(book: list[list], side: int, op: int, pos: int, price: float, size: float, ts: int):
    """Apply one argument-checked operation to one side in place.

    Returns ``(emitted_positions, violation)``.
    """
    shift_levels(book, op, pos, (0.0, 0.0, 0) if op == DELETE else (price, size, ts))
    if op == UPDATE:
        return [pos], None
    bad = order_violation(book[0], side)
    if bad:
        return [], bad
    return list(range(pos, len(book[0]))), None


def new_slot_map(depth: int = DEPTH) -> list[list]:
    """The identity slot map: level i comes from level i before (source -1 marks a written value)."""
    return [list(range(depth)), [0.0] * depth, [0.0] * depth, [0] * depth]


def map_operation(slots: list[list], op: int, pos: int, price: float, size: float, ts: int) -> None:
    """Compose one operation onto a slot map, in place."""
    shift_levels(slots, op, pos, (-1, 0.0, 0.0, 0) if op == DELETE else (-1, price, size, ts))


def apply_slot_map(book: list[list], slots: list[list]) -> list[list]:
    """The side that results from ``book`` after the operations summed up in ``slots``."""
    src = slots[0]
    return [[book[a][j] if j >= 0 else slots[a + 1][i] for i, j in enumerate(src)] for a in range(3)]


# --- argument checks (stateless, in Catalyst) ---------------------------------------


def argument_reason(depth: int = DEPTH):
    op, side, pos = F.col("operation"), F.col("side"), F.col("position")
    sets = op.isin(INSERT, UPDATE)
    return (
        F.when(~op.isin(INSERT, UPDATE, DELETE), F.lit("bad_operation"))
        .when(~side.isin(ASK, BID), F.lit("bad_side"))
        .when((pos < 0) | (pos >= depth), F.lit("bad_position"))
        .when(sets & (F.col("price") < 0), F.lit("negative_price"))
        .when(sets & (F.col("size_value") < 0), F.lit("negative_size"))
    )


def with_size(ops: DataFrame) -> DataFrame:
    """Size text as a double; null or empty is 0."""
    v = F.when(F.col("size").isNull() | (F.col("size") == ""), F.lit(0.0)).otherwise(
        F.coalesce(F.col("size").try_cast("double"), F.lit(0.0))
    )
    return ops.withColumn("size_value", v)


# --- batch fold ---------------------------------------------------------------------

FOLD_INPUT = [
    "code", "session", "side", "seq", "operation", "position", "price", "size_value", "ts_ms",
    "req_id", "market_maker", "is_smart_depth", "recv_us",
]
FOLD_KEY = ["code", "session", "side"]
FOLD_OUTPUT = StructType([
    StructField("seq", LongType()), StructField("req_id", IntegerType()), StructField("code", StringType()),
    StructField("operation", IntegerType()), StructField("op_position", IntegerType()),
    StructField("side", IntegerType()), StructField("position", IntegerType()),
    StructField("price", DoubleType()), StructField("size", DoubleType()), StructField("update_time", LongType()),
    StructField("market_maker", StringType()), StructField("is_smart_depth", BooleanType()),
    StructField("recv_us", LongType()), StructField("reason", StringType()),
])
_OUT = FOLD_OUTPUT.fieldNames()

# Operations of consecutive seq values per chunk. A chunk is one task's
# sequential work; the per-key table of chunk maps stays small.
DEFAULT_CHUNK = 1 << 22

_LEVELS = [StructField("prices", ArrayType(DoubleType())), StructField("sizes", ArrayType(DoubleType())),
           StructField("times", ArrayType(LongType()))]
CHUNK_MAPS = StructType([
    StructField("code", StringType()), StructField("session", LongType()), StructField("side", IntegerType()),
    StructField("chunk", LongType()), StructField("sources", ArrayType(IntegerType())), *_LEVELS,
])
CHUNK_STARTS = StructType([
    StructField("code", StringType()), StructField("session", LongType()), StructField("side", IntegerType()),
    StructField("chunk", LongType()), *_LEVELS,
])


def _chunk_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step 1: one slot map per (key, chunk) of operations sorted by key, chunk and seq."""
    key, slots, done = None, None, []

    def flush():
        if key is not None:
            done.append((*key, slots[0], slots[1], slots[2], slots[3]))

    for b in batches:
        cols = [b[c].tolist() for c in ("code", "session", "side", "chunk", "operation", "position", "price",
                                        "size_value", "ts_ms")]
        for code, session, side, chunk, op, pos, price, size, ts in zip(*cols):
            k = (code, session, side, chunk)
            if k != key:
                flush()
                key, slots = k, new_slot_map()
            map_operation(slots, op, pos, price, size, ts)
        if done:
            yield pd.DataFrame(done, columns=CHUNK_MAPS.fieldNames())
            done = []
    flush()
    if done:
        yield pd.DataFrame(done, columns=CHUNK_MAPS.fieldNames())


def _chunk_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step 2: the book at the start of each chunk, composing a key's chunk maps in chunk order."""
    key, book = None, None
    for b in batches:
        out = []
        for code, session, side, chunk, src, prices, sizes, times in b[CHUNK_MAPS.fieldNames()].itertuples(
                index=False, name=None):
            k = (code, session, side)
            if k != key:
                key, book = k, new_side()
            out.append((code, session, side, chunk, list(book[0]), list(book[1]), list(book[2])))
            book = apply_slot_map(book, [list(src), list(prices), list(sizes), list(times)])
        yield pd.DataFrame(out, columns=CHUNK_STARTS.fieldNames())


def _replay_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step 3: replay each chunk from its starting book (the chunk's first row, ``is_start``)."""
    book = None
    for b in batches:
        out = {name: [] for name in _OUT}
        cols = [b[c].tolist() for c in (*FOLD_INPUT, "is_start", "prices", "sizes", "times")]
        for (code, session, side, seq, op, pos, price, size, ts, req_id, mm, smart, recv,
             is_start, prices, sizes, times) in zip(*cols):
            if is_start:
                book = [list(prices), list(sizes), [int(t) for t in times]]
                continue
            # Start rows leave nulls in the operation columns, so pandas may hand integers over as floats.
            seq, side, op, pos, ts, req_id, recv = (int(v) for v in (seq, side, op, pos, ts, req_id, recv))
            smart = bool(smart)
            emitted, bad = apply_operation(book, side, op, pos, price, size, ts)
            rows = [(pos, None, None, None, bad)] if bad else [
                (p, book[0][p], book[1][p], book[2][p], None) for p in emitted
            ]
            for level, lp, ls, lt, reason in rows:
                for name, v in zip(_OUT, (seq, req_id, code, op, pos, side, level, lp, ls, lt, mm, smart, recv, reason)):
                    out[name].append(v)
        yield pd.DataFrame(out, columns=_OUT)


def fold_books(ops: DataFrame, num_partitions: int | None = None, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Fold argument-checked, gated operations per (code, session, side) in seq order.

    Output: one row per emitted level (reason null) and one per operation
    that broke book order (reason set). The operation's own columns pass
    through the fold, so nothing is joined back afterwards. The result is
    the same for any ``chunk_size``.
    """
    n = num_partitions or ops.sparkSession.sparkContext.defaultParallelism
    chunked = ops.select(*FOLD_INPUT).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_size)).cast("long"))
    keyed = [*FOLD_KEY, "chunk"]
    maps = chunked.repartition(n, *keyed).sortWithinPartitions(*keyed, "seq").mapInPandas(_chunk_maps, CHUNK_MAPS)
    starts = maps.repartition(n, *FOLD_KEY).sortWithinPartitions(*FOLD_KEY, "chunk").mapInPandas(
        _chunk_starts, CHUNK_STARTS
    )
    # Each chunk's starting book becomes its first row: same key and chunk, sorted before every seq.
    start_rows = starts.select(
        *FOLD_KEY, "chunk", (F.col("chunk") * F.lit(chunk_size) - 1).alias("seq"),
        F.lit(True).alias("is_start"), "prices", "sizes", "times",
    )
    op_rows = chunked.withColumn("is_start", F.lit(False))
    both = op_rows.unionByName(start_rows, allowMissingColumns=True)
    staged = both.repartition(n, *keyed).sortWithinPartitions(*keyed, "seq", F.col("is_start").desc())
    return staged.mapInPandas(_replay_chunks, FOLD_OUTPUT)


def book_inputs(
    depth_ops: DataFrame, control: DataFrame, request_ids: DataFrame, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Depth operations of known codes seen while the l2 feed was VALID/ON, with session and checks."""
    states = feed_states(control, request_ids)
    gated = gate(with_codes(depth_ops, request_ids), states, "l2", bucket_size)
    staged = with_size(gated).withColumns(
        {"ts_ms": F.unix_millis("received_at"), "recv_us": F.unix_micros("received_at")}
    )
    return staged.withColumn("arg_reason", argument_reason())


def replay(depth_ops: DataFrame, control: DataFrame, request_ids: DataFrame,
           bucket_size: int = DEFAULT_BUCKET) -> tuple[DataFrame, DataFrame]:
    """``(changes, violations)`` of the legacy books.

    ``changes`` are the emitted levels in the legacy depth record shape;
    ``violations`` are rejected and order-breaking operations with a reason.
    """
    inputs = book_inputs(depth_ops, control, request_ids, bucket_size)
    folded = fold_books(inputs.where(F.col("arg_reason").isNull()))
    changes = folded.where(F.col("reason").isNull()).select(
        "seq", "req_id", F.col("code").alias("trading_symbol"), F.lit(LEGACY_SOURCE).alias("source_system"),
        "side", "position", "price", "size", "update_time", "market_maker", "is_smart_depth",
        F.timestamp_micros("recv_us").alias("extraction_time"),
    )
    order_bad = folded.where(F.col("reason").isNotNull()).select(
        "seq", "req_id", "code", "operation", "side", F.col("op_position").alias("position"), "reason",
    )
    arg_bad = inputs.where(F.col("arg_reason").isNotNull()).select(
        "seq", "req_id", "code", "operation", "side", "position", F.col("arg_reason").alias("reason")
    )
    return changes, arg_bad.unionByName(order_bad)


# --- canonical L2 rows and the current book -------------------------------------------


def book_to_l2(changes: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Legacy book changes as L2 category rows (levels 1..depth, sides ask/bid)."""
    t = F.timestamp_millis(F.unix_millis("extraction_time"))
    rows = changes.select(
        "seq",
        F.lit(LEGACY_SOURCE).alias("source_system_name"),
        F.lit(LEGACY_COMPONENT).alias("component_instance_name"),
        t.alias("ingestion_time"),
        F.lit(LEGACY_EXCHANGE).alias("exchange_code"),
        F.col("trading_symbol").alias("symbol_code"),
        F.lit("futures").alias("symbol_type"),
        "price",
        F.lit("1_USdollar").alias("price_unit"),
        "size",
        F.lit("1_contract").alias("size_unit"),
        F.when(F.col("side") == ASK, F.lit("ask")).otherwise(F.lit("bid")).alias("side"),
        (F.col("position") + 1).cast("int").alias("level"),
        F.lit(depth).cast("int").alias("max_level"),
        t.alias("l2_time"),
    )
    return rows.select(
        *rows.columns, l2_event_ref().alias("event_ref"),
        F.lit(None).cast("long").alias("open_interest"), F.lit(None).cast("string").alias("open_interest_unit"),
    ).select(
        "seq", "source_system_name", "component_instance_name", "ingestion_time", "exchange_code", "symbol_code",
        "symbol_type", "price", "price_unit", "size", "size_unit", "side", "level", "max_level", "l2_time",
        "event_ref", "open_interest", "open_interest_unit",
    )


def latest_levels(l2: DataFrame) -> DataFrame:
    """Latest row per (source, symbol, side, level) by ingestion order; a cleared level has price 0."""
    cols = l2.columns
    keys = ["source_system_name", "symbol_code", "side", "level"]
    best = l2.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("ingestion_time", "seq")).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def book_latest(l2: DataFrame) -> DataFrame:
    """Current book: the latest row of every level, cleared levels dropped."""
    return latest_levels(l2).where(F.col("price") != 0)


def trade_quotes(trades: DataFrame, changes: DataFrame, control: DataFrame) -> DataFrame:
    """Trades with the prevailing best bid and ask.

    A quote is missing when its side was empty or when the book feed was dropped after it:
    a control row that is not VALID/ON stands for two empty sides.
    """
    empty = F.struct(F.lit(0.0).alias("price"), F.lit(0.0).alias("size"))
    best = changes.where(F.col("position") == 0).select(
        "trading_symbol", "seq", *[F.when(F.col("side") == side, F.struct("price", "size")).alias(name)
                                   for name, side in (("ask", ASK), ("bid", BID))])
    dropped = control.where((F.col("feed") == "l2") & ~((F.col("state") == "VALID") & (F.col("status") == "ON")))
    dropped = dropped.select(F.col("symbol_code").alias("trading_symbol"), "seq", empty.alias("ask"), empty.alias("bid"))
    quoted = latest_before(trades.select("trading_symbol", "seq", "ib_time", "price"), best.unionByName(dropped),
                           ["trading_symbol"], "seq", ["ask", "bid"])

    def known(side: str, field: str):
        return F.when(F.col(f"asof_{side}.price") != 0, F.col(f"asof_{side}.{field}"))

    return quoted.select(
        "seq", "trading_symbol", "ib_time", "price", known("bid", "price").alias("bid"),
        known("bid", "size").alias("bid_size"), known("ask", "price").alias("ask"), known("ask", "size").alias("ask_size"),
    ).withColumn("effective_spread", 2 * F.abs(F.col("price") - (F.col("bid") + F.col("ask")) / 2))
