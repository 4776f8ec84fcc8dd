"""Contract selection: the live web-API universe and the legacy request ids.

Both inputs are small fixed discovery answers (a few hundred rows), and both
outputs hold at most n contracts per root, so the results are safe to
broadcast into the tick and book jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.codes import contract_code, eight_digit_expiry

LIVE_ROOTS = ["CL", "NG"]
LIVE_FRONTS = 7
LEGACY_ROOTS = ["CL", "NG"]
LEGACY_FRONTS = 8
LEGACY_BASE_REQ_ID = 5001


def symbol_universe(listings: DataFrame, roots: list[str] = LIVE_ROOTS, n: int = LIVE_FRONTS) -> DataFrame:
    """First ``n`` contracts per root by expiry, with category symbol codes.

    A conid answered several times counts once, at its smallest seq. Rows
    need an expiry of exactly eight digits; expired contracts are kept.
    ``universe_order`` numbers the result by expiry, then root order, then seq.
    """
    first = Window.partitionBy("conid").orderBy("seq")
    once = (
        listings.where(F.col("root").isin(roots))
        .withColumn("_r", F.row_number().over(first))
        .where("_r = 1")
        .where(eight_digit_expiry(F.col("expiry")))
    )
    by_root = Window.partitionBy("root").orderBy(F.col("expiry").cast("long"), "seq")
    ranked = once.withColumn("front_rank", F.row_number().over(by_root)).where(F.col("front_rank") <= n)
    root_order = F.array_position(F.array(*[F.lit(r) for r in roots]), F.col("root"))
    # At most n * len(roots) rows reach this global ordering.
    everything = Window.orderBy(F.col("expiry").cast("long"), root_order, "seq")
    return ranked.select(
        "conid",
        "root",
        "expiry",
        contract_code(F.col("root"), F.col("expiry")).alias("symbol_code"),
        F.col("front_rank").cast("int"),
        F.row_number().over(everything).cast("int").alias("universe_order"),
    )


def legacy_request_ids(
    listings: DataFrame,
    roots: list[str] = LEGACY_ROOTS,
    n: int = LEGACY_FRONTS,
    base: int = LEGACY_BASE_REQ_ID,
) -> DataFrame:
    """First ``n`` distinct contract months per root, numbered from ``base`` root after root.

    Months are the first six characters of ``contract_month``, ordered as an
    integer with non-numeric months last, ties by seq; null and empty months
    are skipped. The first listing of a month is kept. ``code`` is the local
    symbol when it is non-empty, else the root.
    """
    m6 = F.substring(F.col("contract_month"), 1, 6)
    month_num = F.when(m6.rlike("^[+-]?[0-9]+$"), m6.try_cast("long"))
    rows = (
        listings.where(F.col("root").isin(roots))
        .withColumn("_m6", m6)
        .where(F.col("_m6").isNotNull() & (F.col("_m6") != ""))
        .withColumn("_num", month_num)
    )
    first_of_month = Window.partitionBy("root", "_m6").orderBy("seq")
    firsts = rows.withColumn("_r", F.row_number().over(first_of_month)).where("_r = 1")
    walk = Window.partitionBy("root").orderBy(F.col("_num").asc_nulls_last(), "seq")
    kept = firsts.withColumn("_rank", F.row_number().over(walk)).where(F.col("_rank") <= n)
    root_pos = F.array_position(F.array(*[F.lit(r) for r in roots]), F.col("root"))
    # At most n * len(roots) rows: number roots in order, then ranks within them.
    everything = Window.orderBy(root_pos, "_rank")
    return kept.select(
        (F.lit(base) - 1 + F.row_number().over(everything)).cast("int").alias("req_id"),
        "root",
        "seq",
        "local_symbol",
        F.col("_m6").alias("contract_month"),
        F.when(F.col("local_symbol").isNotNull() & (F.col("local_symbol") != ""), F.col("local_symbol"))
        .otherwise(F.col("root"))
        .alias("code"),
    )
