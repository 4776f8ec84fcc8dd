"""A nonlinear one-factor model of contract returns, fitted by iterative solvers on Spark.

Returns ``r[i, t]`` of contract ``i`` in minute ``t`` (missing where a
contract did not trade) are modelled as ``r[i, t] = a[i] + b[i] * f[t] + e``
with one common factor ``f``:

1. **Fixed point.** The factor and its least-squares loadings solve
   ``b[i] = sum_t f[t] r[i, t] / sum_t f[t]^2`` and
   ``f[t] = sum_i b[i] r[i, t] / sum_i b[i]^2`` jointly, over the observed
   cells only. Alternating the two updates (the factor rescaled to unit
   root-mean-square each round) is a power iteration that converges to the
   leading factor of the return panel, gaps included.
2. **Newton-Raphson.** Per contract, intercept and loading are refitted
   under the pseudo-Huber loss ``d^2 (sqrt(1 + (u / d)^2) - 1)`` of the
   residual ``u``, which is quadratic near zero and linear in the tails, so
   jumps and bad prints pull the loading less than in least squares. The
   loss is smooth and convex, so Newton steps from the least-squares start
   converge quickly; ``d`` is ``huber_k`` times the least-squares residual
   deviation of the contract.

Every update is a grouped aggregation over the long return table (by minute
or by contract), joined to a small table of the other side's current
values, so the work spreads over the cluster and nothing but one
convergence number per round reaches the driver. The return table is
checkpointed once, and each round's small tables are checkpointed, so the
plan stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["source_system_name", "symbol_code"]
MIN_OBS = 3


def return_panel(returns: DataFrame) -> DataFrame:
    """Observed cells ``(source, symbol, t, r)`` of contracts with at least ``MIN_OBS`` returns, checkpointed."""
    cells = returns.where(F.col("ret").isNotNull() & ~F.isnan("ret")).select(
        *KEYS, F.unix_micros("bar_start_time").alias("t"), F.col("ret").alias("r")
    )
    counts = cells.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_obs"))
    kept = cells.join(counts.where(F.col("n_obs") >= MIN_OBS).select(*KEYS), KEYS, "left_semi")
    return kept.checkpoint()


def observed(returns: DataFrame) -> DataFrame:
    """Number of observed returns (``n_obs``) of every contract, those without any included."""
    seen = F.col("ret").isNotNull() & ~F.isnan("ret")
    return returns.groupBy(*KEYS).agg(F.count_if(seen).alias("n_obs"))


def _unit_rms(f: DataFrame) -> DataFrame:
    rms = f.agg(F.sqrt(F.avg(F.col("f") * F.col("f")))).first()[0]
    if not rms:
        return f
    return f.select("t", (F.col("f") / F.lit(rms)).alias("f"))


def fixed_point_factor(panel: DataFrame, max_rounds: int = 30, tol: float = 1e-9) -> tuple[DataFrame, DataFrame, int, float]:
    """``(factor, loadings, rounds, step)``: the leading factor ``f`` per minute ``t`` and the loadings ``b``.

    ``step`` is the largest change of the last round. It stays above ``tol`` where the rounds ended
    before the factor settled, as happens when most minutes hold a return of one contract only.

    Starts from the cross-sectional mean return. The sign is fixed so that
    the loadings sum to a non-negative value.
    """
    f = _unit_rms(panel.groupBy("t").agg(F.avg("r").alias("f"))).checkpoint()
    rounds, step = 0, 0.0
    for rounds in range(1, max_rounds + 1):
        b = panel.join(f, "t").groupBy(*KEYS).agg(
            F.try_divide(F.sum(F.col("f") * F.col("r")), F.sum(F.col("f") * F.col("f"))).alias("b")
        ).where(F.col("b").isNotNull()).checkpoint()
        new = panel.join(b, KEYS).groupBy("t").agg(
            F.try_divide(F.sum(F.col("b") * F.col("r")), F.sum(F.col("b") * F.col("b"))).alias("f")
        ).where(F.col("f").isNotNull())
        new = _unit_rms(new).checkpoint()
        step = new.join(f.withColumnRenamed("f", "old"), "t", "full").agg(
            F.max(F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))
        ).first()[0]
        f = new
        if step is None or step < tol:
            break
    b = panel.join(f, "t").groupBy(*KEYS).agg(
        F.try_divide(F.sum(F.col("f") * F.col("r")), F.sum(F.col("f") * F.col("f"))).alias("b")
    ).where(F.col("b").isNotNull())
    if (b.agg(F.sum("b")).first()[0] or 0.0) < 0:
        f = f.select("t", (-F.col("f")).alias("f"))
        b = b.select(*KEYS, (-F.col("b")).alias("b"))
    return f, b.checkpoint(), rounds, step or 0.0


def _least_squares_start(panel: DataFrame, f: DataFrame, huber_k: float) -> DataFrame:
    j = panel.join(f, "t")
    s = j.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.regr_intercept("r", "f").alias("a_ls"),
        F.regr_slope("r", "f").alias("b_ls"),
        F.regr_sxx("r", "f").alias("sxx"),
        F.regr_syy("r", "f").alias("syy"),
        F.regr_sxy("r", "f").alias("sxy"),
    )
    ssr = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    scale = F.sqrt(ssr / F.col("n_obs"))
    delta = F.when(scale > 0, F.lit(huber_k) * scale).otherwise(F.lit(1e-12))
    return s.where(F.col("b_ls").isNotNull()).select(
        *KEYS, "n_obs", "a_ls", "b_ls", delta.alias("huber_delta"),
        F.col("a_ls").alias("a"), F.col("b_ls").alias("b"),
    )


def _newton_step(panel: DataFrame, f: DataFrame, params: DataFrame) -> DataFrame:
    j = panel.join(f, "t").join(params.select(*KEYS, "a", "b", "huber_delta"), KEYS)
    u = F.col("r") - F.col("a") - F.col("b") * F.col("f")
    z = u / F.col("huber_delta")
    w = F.pow(F.lit(1.0) + z * z, F.lit(-0.5))
    staged = j.select(*KEYS, "f", (u * w).alias("psi"), F.pow(w, F.lit(3.0)).alias("dpsi"))
    sums = staged.groupBy(*KEYS).agg(
        (-F.sum("psi")).alias("ga"), (-F.sum(F.col("psi") * F.col("f"))).alias("gb"),
        F.sum("dpsi").alias("haa"), F.sum(F.col("dpsi") * F.col("f")).alias("hab"),
        F.sum(F.col("dpsi") * F.col("f") * F.col("f")).alias("hbb"),
    )
    det = F.col("haa") * F.col("hbb") - F.col("hab") * F.col("hab")
    da = F.coalesce(F.try_divide(F.col("hbb") * F.col("ga") - F.col("hab") * F.col("gb"), det), F.lit(0.0))
    db = F.coalesce(F.try_divide(F.col("haa") * F.col("gb") - F.col("hab") * F.col("ga"), det), F.lit(0.0))
    moved = params.join(sums.select(*KEYS, da.alias("da"), db.alias("db")), KEYS, "left").fillna(0.0, ["da", "db"])
    return moved.select(
        *[c for c in params.columns if c not in ("a", "b", "step")],
        (F.col("a") - F.col("da")).alias("a"), (F.col("b") - F.col("db")).alias("b"),
        F.greatest(F.abs("da"), F.abs("db")).alias("step"),
    )


def newton_robust_loadings(panel: DataFrame, f: DataFrame, huber_k: float = 1.345, max_steps: int = 25,
                           tol: float = 1e-10) -> tuple[DataFrame, int]:
    """``(params, steps)``: per contract the least-squares and pseudo-Huber intercept and loading."""
    params = _least_squares_start(panel, f, huber_k).withColumn("step", F.lit(None).cast("double")).checkpoint()
    steps = 0
    for steps in range(1, max_steps + 1):
        params = _newton_step(panel, f, params).checkpoint()
        largest = params.agg(F.max("step")).first()[0]
        if largest is None or largest < tol:
            break
    return params, steps


def nonlinear_factor_model(returns: DataFrame, huber_k: float = 1.345, max_rounds: int = 30,
                           max_steps: int = 25) -> tuple[DataFrame, DataFrame]:
    """``(contracts, factor)`` of the one-factor model of minute returns.

    ``contracts`` has per source and symbol: n_obs, factor_loading (fixed
    point), alpha_ls and beta_ls (least squares on the factor), alpha_robust
    and beta_robust (Newton-Raphson under the pseudo-Huber loss),
    huber_delta, the rounds and steps the solvers ran, and the last change of
    the factor (factor_step) and of the contract (last_step), which tell how
    far each solver had settled. A contract with fewer than ``MIN_OBS``
    returns has null fits. ``factor`` has the factor value per minute.
    """
    panel = return_panel(returns)
    f, b, rounds, factor_step = fixed_point_factor(panel, max_rounds)
    params, steps = newton_robust_loadings(panel, f, huber_k, max_steps)
    fits = params.drop("n_obs").join(b.withColumnRenamed("b", "factor_loading"), KEYS, "left")
    out = observed(returns).join(fits, KEYS, "left").select(
        *KEYS, "n_obs", "factor_loading", F.col("a_ls").alias("alpha_ls"), F.col("b_ls").alias("beta_ls"),
        F.col("a").alias("alpha_robust"), F.col("b").alias("beta_robust"), "huber_delta",
        F.lit(rounds).alias("factor_rounds"), F.lit(float(factor_step)).alias("factor_step"), F.lit(steps).alias("newton_steps"),
        F.col("step").alias("last_step"),
    )
    return out, f.select(F.timestamp_micros("t").alias("bar_start_time"), F.col("f").alias("factor"))
