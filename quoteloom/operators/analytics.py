"""Cross-contract analytics over one-minute bars and indicators over ticks.

Bar-based analytics work on one row per contract and minute, so their size is
bounded by contracts x minutes, not by raw volume. Pairwise statistics are
built from per-partition moment matrices combined by an aggregate, so no job
materialises all pairs of contracts per minute.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quoteloom.functions.dates import utc_date
from quoteloom.operators.fill import carry_forward, number_rows, rolling_chunks
from quoteloom.operators.lookup import BROADCAST_MAX_ROWS, small_side

KEYS = ["source_system_name", "symbol_code"]
MINUTE_US = 60_000_000


# --- returns ---------------------------------------------------------------------


def minute_returns(bars: DataFrame) -> DataFrame:
    """Simple one-minute returns from consecutive one-minute closes; gaps break the chain.

    Per contract this is ordered by minute; its size is bounded by minutes,
    whatever the tick volume.
    """
    w = Window.partitionBy(*KEYS).orderBy("bar_start_time")
    prev_start = F.lag("bar_start_time").over(w)
    prev_close = F.lag("close").over(w)
    staged = bars.select(*KEYS, "bar_start_time", "close", prev_start.alias("_ps"), prev_close.alias("prev_close"))
    adjacent = F.unix_micros("_ps") == F.unix_micros("bar_start_time") - F.lit(MINUTE_US)
    return staged.where(adjacent).select(
        *KEYS, "bar_start_time", "close", "prev_close",
        (F.try_divide(F.col("close"), F.col("prev_close")) - 1).alias("ret"),
    )


def _key_index(returns: DataFrame) -> DataFrame:
    # One row per contract: bounded by the instrument universe.
    keys = returns.select(*KEYS).distinct()
    return keys.withColumn("k", (F.row_number().over(Window.orderBy(*KEYS)) - 1).cast("int"))


# --- pairwise correlation -----------------------------------------------------------

_PAIR_STATS = StructType([
    StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("n", LongType()),
    StructField("sa", DoubleType()), StructField("sb", DoubleType()), StructField("qa", DoubleType()),
    StructField("qb", DoubleType()), StructField("sab", DoubleType()), StructField("mina", DoubleType()),
    StructField("maxa", DoubleType()), StructField("minb", DoubleType()), StructField("maxb", DoubleType()),
])


def _pair_partials(k: int):
    block = max(1, 2_000_000 // max(1, k * k))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames)
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        mn = np.full((k, k), np.inf)
        mx = np.full((k, k), -np.inf)
        minutes = df["t"].to_numpy()
        uniq, row = np.unique(minutes, return_inverse=True)
        for lo in range(0, len(uniq), block):
            sel = (row >= lo) & (row < lo + block)
            t = row[sel] - lo
            x = np.zeros((min(block, len(uniq) - lo), k))
            m = np.zeros_like(x)
            x[t, df["k"].to_numpy()[sel]] = df["ret"].to_numpy()[sel]
            m[t, df["k"].to_numpy()[sel]] = 1.0
            n += m.T @ m
            sx += x.T @ m
            sxx += (x * x).T @ m
            sxy += x.T @ x
            both = (m[:, :, None] * m[:, None, :]) > 0
            xa = np.broadcast_to(x[:, :, None], both.shape)
            mn = np.minimum(mn, np.where(both, xa, np.inf).min(axis=0))
            mx = np.maximum(mx, np.where(both, xa, -np.inf).max(axis=0))
        a, b = np.nonzero(np.triu(n, 1) > 0)
        yield pd.DataFrame({
            "a": a.astype("int32"), "b": b.astype("int32"), "n": n[a, b].astype("int64"),
            "sa": sx[a, b], "sb": sx[b, a], "qa": sxx[a, b], "qb": sxx[b, a], "sab": sxy[a, b],
            "mina": mn[a, b], "maxa": mx[a, b], "minb": mn[b, a], "maxb": mx[b, a],
        })

    return run


def contract_correlations(returns: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Pearson correlation of time-aligned returns for every pair of contracts sharing a minute.

    Minutes are hash-partitioned; each task turns its minutes into a dense
    minutes x contracts block and adds up co-moment matrices (counts, sums,
    squares, cross products, and per-pair min and max to detect a constant
    side exactly). A grouped sum combines the partials. Output is ordered
    pairs a < b by (source, symbol).
    """
    r = returns.where(F.col("ret").isNotNull())
    index = _key_index(r)
    k = index.count()
    if k < 2:
        return r.sparkSession.createDataFrame(
            [], "source_a string, symbol_a string, source_b string, symbol_b string, n_obs long, correlation double"
        )
    n_parts = num_partitions or r.sparkSession.sparkContext.defaultParallelism
    index = F.broadcast(index) if k <= BROADCAST_MAX_ROWS else index
    long = r.join(index, KEYS).select(F.unix_micros("bar_start_time").alias("t"), "k", "ret")
    partials = long.repartition(n_parts, "t").mapInPandas(_pair_partials(k), _PAIR_STATS)
    s = partials.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"), F.sum("qa").alias("qa"),
        F.sum("qb").alias("qb"), F.sum("sab").alias("sab"), F.min("mina").alias("mina"),
        F.max("maxa").alias("maxa"), F.min("minb").alias("minb"), F.max("maxb").alias("maxb"),
    )
    n = F.col("n").cast("double")
    ma, mb = F.col("sa") / n, F.col("sb") / n
    cov = F.col("sab") / n - ma * mb
    va = F.greatest(F.col("qa") / n - ma * ma, F.lit(0.0))
    vb = F.greatest(F.col("qb") / n - mb * mb, F.lit(0.0))
    corr = F.least(F.greatest(F.try_divide(cov, F.sqrt(va * vb)), F.lit(-1.0)), F.lit(1.0))
    constant = (F.col("mina") == F.col("maxa")) | (F.col("minb") == F.col("maxb"))
    out = s.select("a", "b", F.col("n").alias("n_obs"),
                   F.when((F.col("n") >= 2) & ~constant, corr).alias("correlation"))
    ia = index.select(F.col("k").alias("a"), F.col("source_system_name").alias("source_a"),
                      F.col("symbol_code").alias("symbol_a"))
    ib = index.select(F.col("k").alias("b"), F.col("source_system_name").alias("source_b"),
                      F.col("symbol_code").alias("symbol_b"))
    return out.join(ia, "a").join(ib, "b").select(
        "source_a", "symbol_a", "source_b", "symbol_b", "n_obs", "correlation"
    )


# --- rolling regression ----------------------------------------------------------------


def rolling_regression(returns: DataFrame, benchmark: tuple[str, str], windows: list[int]) -> DataFrame:
    """Slope and intercept of each contract's returns on a benchmark's over rolling observation windows.

    Observations are the minutes where both have a return. Each contract's
    aligned rows are numbered and cut into chunks with a halo of the largest
    window, so one long history still spreads over several tasks.
    """
    r = returns.where(F.col("ret").isNotNull())
    bench = r.where((F.col("source_system_name") == benchmark[0]) & (F.col("symbol_code") == benchmark[1]))
    bx = bench.select("bar_start_time", F.col("ret").alias("x"))
    others = r.where(~((F.col("source_system_name") == benchmark[0]) & (F.col("symbol_code") == benchmark[1])))
    aligned = others.select(*KEYS, "bar_start_time", F.col("ret").alias("y")).join(bx, "bar_start_time")
    day = F.floor(F.unix_micros("bar_start_time") / F.lit(86_400_000_000))
    numbered = number_rows(aligned, KEYS, day, ["bar_start_time"], "obs")
    wmax = max(windows)
    chunked = rolling_chunks(numbered, KEYS, "obs", wmax - 1)
    parts = []
    for w in windows:
        frame = Window.partitionBy(*KEYS, "chunk").orderBy("obs").rowsBetween(-(w - 1), 0)
        stats = chunked.select(
            *KEYS, "bar_start_time", "halo",
            F.count(F.lit(1)).over(frame).alias("_n"),
            F.covar_pop("x", "y").over(frame).alias("_cov"),
            F.var_pop("x").over(frame).alias("_vx"),
            F.avg("x").over(frame).alias("_mx"),
            F.avg("y").over(frame).alias("_my"),
        ).where(~F.col("halo") & (F.col("_n") == w))
        slope = F.when(F.col("_vx") != 0, F.col("_cov") / F.col("_vx"))
        parts.append(stats.select(
            *KEYS, F.lit(w).cast("int").alias("window"), "bar_start_time",
            slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- synthetic index ---------------------------------------------------------------------


def synthetic_index(bars: DataFrame, source: str, weights: dict[str, float]) -> DataFrame:
    """Weighted index of forward-filled closes on a minute grid.

    The grid runs from the first minute by which every member has traded to
    the last minute any member trades. Each member's grid minutes are merged
    with its bars and the close carried forward by the scalable fill.
    """
    spark = bars.sparkSession
    members = list(weights)
    m = bars.where((F.col("source_system_name") == source) & F.col("symbol_code").isin(members)).select(
        "symbol_code", (F.unix_micros("bar_start_time") / F.lit(MINUTE_US)).cast("long").alias("minute"), "close"
    )
    firsts = m.groupBy("symbol_code").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    # Three scalars come back to the driver: members seen and the grid bounds.
    span = firsts.agg(F.count(F.lit(1)).alias("n"), F.max("first").alias("lo"), F.max("last").alias("hi")).first()
    wt = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "symbol_code string, weight double")
    if span["n"] != len(members) or span["lo"] > span["hi"]:
        wt = wt.limit(0)
        lo = hi = 0
    else:
        lo, hi = span["lo"], span["hi"]
    grid = wt.select("symbol_code", "weight", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("minute"))
    rows = grid.select("symbol_code", "minute", F.lit(None).cast("double").alias("close"),
                       F.lit(True).alias("on_grid"), "weight").unionByName(
        m.select("symbol_code", "minute", "close", F.lit(False).alias("on_grid"),
                 F.lit(None).cast("double").alias("weight"))
    )
    # Bars sort before grid rows of the same minute, so a grid row sees its own minute's close.
    rows = rows.withColumn("_ord", F.col("minute") * 2 + F.col("on_grid").cast("long"))
    filled = carry_forward(rows, ["symbol_code"], "_ord", ["close"], bucket_size=1 << 21)
    fresh = m.select("symbol_code", "minute", F.lit(1).alias("_fresh"))
    g = filled.where("on_grid").join(fresh, ["symbol_code", "minute"], "left")
    return g.groupBy("minute").agg(
        F.sum(F.col("weight") * F.col("filled_close")).alias("index_value"),
        F.count("_fresh").cast("int").alias("fresh_members"),
    ).select(F.timestamp_micros(F.col("minute") * MINUTE_US).alias("bar_start_time"), "index_value", "fresh_members")


# --- cross-sectional regression ------------------------------------------------------------


def cross_sectional_factors(returns: DataFrame, expiries: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per root and minute, regress returns across the curve on days to expiry.

    ``expiries`` has symbol_code and expiry_date, one row per code, and is
    bounded by the contract listings, so it is broadcast.
    """
    r = returns.where(F.col("ret").isNotNull()).join(small_side(expiries), "symbol_code")
    x = F.datediff(F.col("expiry_date"), utc_date("bar_start_time")).cast("double")
    staged = r.select(F.substring("symbol_code", 1, 2).alias("root"), "bar_start_time", x.alias("x"), F.col("ret").alias("y"))
    return staged.groupBy("root", "bar_start_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    ).where(F.col("n") >= min_rows)


# --- principal components ----------------------------------------------------------------------


def _moment_partials(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames)
        uniq, row = np.unique(df["t"].to_numpy(), return_inverse=True)
        x = np.zeros((len(uniq), k))
        x[row, df["k"].to_numpy()] = df["ret"].to_numpy()
        xtx = x.T @ x
        s = x.sum(axis=0)
        i, j = np.nonzero(np.ones((k, k)))
        yield pd.DataFrame({
            "i": i.astype("int32"), "j": j.astype("int32"), "xtx": xtx[i, j],
            "si": s[i], "m": np.full(len(i), len(uniq), dtype="int64"),
        })
    return run


_MOMENTS = StructType([
    StructField("i", IntegerType()), StructField("j", IntegerType()), StructField("xtx", DoubleType()),
    StructField("si", DoubleType()), StructField("m", LongType()),
])


def pca_features(returns: DataFrame, k_components: int = 3, num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Leading principal-component scores of the dense minute x contract return matrix.

    The covariance comes from per-partition moment matrices summed by an
    aggregate; only the contracts x contracts matrix reaches the driver for
    the eigen-decomposition. Scores are computed by the executors with the
    loadings broadcast. Returns ``(features, loadings)``.
    """
    spark = returns.sparkSession
    r = returns.where(F.col("ret").isNotNull())
    index = _key_index(r)
    keys = index.orderBy("k").collect()
    k = len(keys)
    n_parts = num_partitions or spark.sparkContext.defaultParallelism
    index = F.broadcast(index) if k <= BROADCAST_MAX_ROWS else index
    long = r.join(index, KEYS).select(F.unix_micros("bar_start_time").alias("t"), "k", "ret")
    parted = long.repartition(n_parts, "t")
    sums = parted.mapInPandas(_moment_partials(k), _MOMENTS).groupBy("i", "j").agg(
        F.sum("xtx").alias("xtx"), F.sum("si").alias("si"), F.sum("m").alias("m")
    )
    mat = sums.collect()
    empty_f = spark.createDataFrame([], "bar_start_time timestamp, component int, score double, eigenvalue double, explained_ratio double")
    empty_l = spark.createDataFrame([], "component int, source_system_name string, symbol_code string, loading double")
    if k == 0 or not mat:
        return empty_f, empty_l
    xtx = np.zeros((k, k))
    s = np.zeros(k)
    m = 0
    for row in mat:
        xtx[row["i"], row["j"]] = row["xtx"]
        if row["i"] == row["j"]:
            s[row["i"]] = row["si"]
            m = row["m"]
    if m < 2:
        return empty_f, empty_l
    mu = s / m
    cov = (xtx - m * np.outer(mu, mu)) / (m - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k_components]
    trace = float(np.trace(cov))
    comps = []
    for c, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append((c, float(vals[idx]), v))
    loadings = spark.createDataFrame(
        [(c, keys[i]["source_system_name"], keys[i]["symbol_code"], float(v[i])) for c, _, v in comps for i in range(k)],
        "component int, source_system_name string, symbol_code string, loading double",
    )
    bc = spark.sparkContext.broadcast((mu, [(c, ev, v) for c, ev, v in comps], trace))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mu_, comps_, tr = bc.value
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames)
        uniq, row = np.unique(df["t"].to_numpy(), return_inverse=True)
        x = np.zeros((len(uniq), len(mu_)))
        x[row, df["k"].to_numpy()] = df["ret"].to_numpy()
        xc = x - mu_
        for c, ev, v in comps_:
            yield pd.DataFrame({
                "t": uniq.astype("int64"), "component": np.full(len(uniq), c, dtype="int32"),
                "score": xc @ v, "eigenvalue": np.full(len(uniq), ev),
                "explained_ratio": np.full(len(uniq), ev / tr if tr else np.nan),
            })

    schema = "t long, component int, score double, eigenvalue double, explained_ratio double"
    feats = parted.mapInPandas(score, schema).select(
        F.timestamp_micros("t").alias("bar_start_time"), "component", "score", "eigenvalue", "explained_ratio"
    )
    return feats, loadings


# --- indicators ------------------------------------------------------------------------------

BOLLINGER_N = 30
BOLLINGER_K = 2.0


def bollinger_bands(ticks: DataFrame, n: int = BOLLINGER_N, k: float = BOLLINGER_K) -> DataFrame:
    """Bollinger mid, upper and lower over full ``n``-tick frames per contract, as indicator rows.

    Ticks are numbered per contract in (tick_time, seq) order and cut into
    chunks with an ``n - 1`` row halo, so a hot contract's frames are
    computed by many tasks.
    """
    hour = F.floor(F.unix_micros("tick_time") / F.lit(3_600_000_000))
    base = ticks.select(*KEYS, "tick_time", "seq", "price", "event_ref")
    numbered = number_rows(base, KEYS, hour, ["tick_time", "seq"], "idx")
    chunked = rolling_chunks(numbered, KEYS, "idx", n - 1)
    frame = Window.partitionBy(*KEYS, "chunk").orderBy("idx").rowsBetween(-(n - 1), 0)
    stats = chunked.select(
        *KEYS, "tick_time", "event_ref", "halo",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.avg("price").over(frame).alias("mid"),
        F.stddev_pop("price").over(frame).alias("sd"),
    ).where(~F.col("halo") & (F.col("_n") == n))
    rows = stats.select(
        "*",
        F.explode(F.array(
            F.struct(F.lit("bollinger_mid").alias("name"), F.col("mid").alias("value")),
            F.struct(F.lit("bollinger_upper").alias("name"), (F.col("mid") + k * F.col("sd")).alias("value")),
            F.struct(F.lit("bollinger_lower").alias("name"), (F.col("mid") - k * F.col("sd")).alias("value")),
        )).alias("_i"),
    )
    return rows.select(
        F.col("source_system_name"),
        F.lit(None).cast("string").alias("component_instance_name"),
        F.lit(None).cast("timestamp").alias("ingestion_time"),
        F.col("event_ref").alias("category_schema_ref"),
        F.col("tick_time").alias("market_event_time"),
        "symbol_code",
        F.lit("tick").alias("indicator_scope"),
        F.col("_i.name").alias("indicator_name"),
        F.col("_i.value").alias("indicator_value"),
        F.lit("1_USdollar").alias("indicator_value_unit"),
    )


def event_indicators(base: DataFrame, indicators: DataFrame, scope: str = "tick") -> DataFrame:
    """Denormalised base rows + indicator rows, joined by reference (never by time)."""
    ind = indicators.where(F.col("indicator_scope") == scope).select(
        F.col("category_schema_ref").alias("event_ref"), "indicator_name", "indicator_value", "indicator_value_unit"
    )
    return base.join(ind, "event_ref")


# --- releases and ticks -----------------------------------------------------------------------

# Release-code prefixes and the roots they move; other codes link CL and NG.
RELEASE_LINKS = {"ESO-": ["CL", "HO", "RB"], "GSA-": ["NG"]}
DEFAULT_LINK = ["CL", "NG"]


def release_windows(releases: DataFrame, ticks: DataFrame, before_s: int = 300, after_s: int = 900) -> DataFrame:
    """Ticks of linked roots within ``[release - before, release + after]`` of each release.

    Each release is expanded to the minutes its window touches (a bounded
    number), ticks are equi-joined on (root, minute), and the exact range is
    filtered after: no range join and no candidate blow-up.
    """
    root_of = F.when(F.col("release_code").startswith("ESO-"), F.array(*[F.lit(r) for r in RELEASE_LINKS["ESO-"]]))
    root_of = root_of.when(F.col("release_code").startswith("GSA-"), F.array(*[F.lit(r) for r in RELEASE_LINKS["GSA-"]]))
    root_of = root_of.otherwise(F.array(*[F.lit(r) for r in DEFAULT_LINK]))
    rt = F.unix_micros("release_time")
    lo = F.floor((rt - F.lit(before_s * 1_000_000)) / F.lit(MINUTE_US))
    hi = F.floor((rt + F.lit(after_s * 1_000_000)) / F.lit(MINUTE_US))
    rel = releases.select(
        F.col("source_system_name").alias("release_source"), "release_code", "release_time",
        root_of.alias("_roots"), F.sequence(lo.cast("long"), hi.cast("long")).alias("_minutes"),
    ).select(
        "release_source", "release_code", "release_time", F.explode("_roots").alias("root"), "_minutes"
    ).select("release_source", "release_code", "release_time", "root", F.explode("_minutes").alias("minute"))
    t = ticks.select(
        "event_ref", "seq", "source_system_name", "symbol_code", "tick_time", "price", "size",
        F.substring("symbol_code", 1, 2).alias("root"),
        F.floor(F.unix_micros("tick_time") / F.lit(MINUTE_US)).cast("long").alias("minute"),
    )
    j = t.join(rel, ["root", "minute"])
    offset_us = F.unix_micros("tick_time") - F.unix_micros("release_time")
    inside = (offset_us >= -before_s * 1_000_000) & (offset_us <= after_s * 1_000_000)
    return j.where(inside).select(
        "release_source", "release_code", "release_time", "event_ref", "seq", "source_system_name",
        "symbol_code", "tick_time", "price", "size",
        F.floor(offset_us / F.lit(1000)).cast("long").alias("offset_ms"),
    )


def release_reaction(windows: DataFrame) -> DataFrame:
    """Per release and contract: last price before the release, last price of the window, the move."""
    keys = ["release_source", "release_code", "release_time", "source_system_name", "symbol_code"]
    # (tick_time, seq) as one number: unlike a struct, it is aggregated by hashing, without sorting all windows.
    order = F.unix_micros("tick_time").cast("decimal(18,0)") * F.lit(Decimal(2 * 10 ** 19)) + F.coalesce(
        "seq", F.lit(-(2 ** 63))).cast("decimal(19,0)")
    before = F.col("offset_ms") < 0
    agg = windows.groupBy(*keys).agg(
        F.max_by("price", F.when(before, order)).alias("price_before"),
        F.max_by("price", order).alias("price_after"),
        F.count_if(~before).alias("ticks_after"),
    )
    return agg.where(F.col("price_before").isNotNull() & (F.col("ticks_after") > 0)).select(
        *keys, "price_before", "price_after", (F.col("price_after") - F.col("price_before")).alias("move"),
        "ticks_after",
    )


# --- calendar spreads -------------------------------------------------------------------------


def calendar_spreads(minute_bars: DataFrame, universe: DataFrame, source: str) -> DataFrame:
    """Front-minus-second one-minute close spread per root, where both contracts have a bar."""
    exp = universe.select("root", "expiry", "front_rank", "symbol_code")
    w_code = Window.partitionBy("root", "expiry").orderBy("front_rank")
    per_expiry = exp.withColumn("_r", F.row_number().over(w_code)).where("_r = 1")
    w_exp = Window.partitionBy("root").orderBy(F.col("expiry").cast("long"))
    ranked = per_expiry.withColumn("_e", F.row_number().over(w_exp)).where(F.col("_e") <= 2)
    legs = ranked.groupBy("root").agg(
        F.max(F.when(F.col("_e") == 1, F.col("symbol_code"))).alias("front_symbol"),
        F.max(F.when(F.col("_e") == 2, F.col("symbol_code"))).alias("second_symbol"),
    ).where(F.col("second_symbol").isNotNull())
    b = minute_bars.where(F.col("source_system_name") == source).select("symbol_code", "bar_start_time", "close")
    legs = small_side(legs)
    front = b.join(legs, b.symbol_code == legs.front_symbol).select(
        "root", "bar_start_time", "front_symbol", "second_symbol", F.col("close").alias("front_close")
    )
    second = b.select(F.col("symbol_code").alias("second_symbol"), "bar_start_time", F.col("close").alias("second_close"))
    j = front.join(second, ["second_symbol", "bar_start_time"])
    return j.select(
        "root", "bar_start_time", "front_symbol", "second_symbol", "front_close", "second_close",
        (F.col("front_close") - F.col("second_close")).alias("spread"),
    )
