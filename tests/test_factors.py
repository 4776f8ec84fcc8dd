"""The factor model's solvers against the same iterations written out in numpy."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import factors

T0 = dt.datetime(2030, 1, 2, 14, 0)


def returns_rows():
    # Made-up minute returns for the test: four contracts driven by one factor with noise and a jump,
    # gaps in two of them, a contract too short to fit and a row without a return.
    rng = random.Random(3)
    rows = []
    common = [rng.gauss(0, 1e-3) for _ in range(40)]
    for sym, beta, gap in (("CLG30", 1.0, set()), ("CLH30", 0.8, {3, 4, 17}), ("NGG30", -0.5, {10}), ("NGH30", 1.4, set())):
        for i, c in enumerate(common):
            if i in gap:
                continue
            r = beta * c + rng.gauss(0, 2e-4) + (0.01 if (sym, i) == ("NGH30", 25) else 0.0)
            rows.append(("src", sym, T0 + dt.timedelta(minutes=i), r))
    rows += [("src", "HOG30", T0, 0.001), ("src", "HOG30", T0 + dt.timedelta(minutes=1), 0.002)]
    rows.append(("src", "CLG30", T0 + dt.timedelta(minutes=50), None))
    return rows


def numpy_model(rows, rounds, steps, k=1.345):
    cells = [(s, t, r) for _, s, t, r in rows if r is not None]
    counts = {}
    for s, _, _ in cells:
        counts[s] = counts.get(s, 0) + 1
    cells = [c for c in cells if counts[c[0]] >= factors.MIN_OBS]
    syms = sorted({c[0] for c in cells})
    ts = sorted({c[1] for c in cells})
    R = np.full((len(syms), len(ts)), np.nan)
    for s, t, r in cells:
        R[syms.index(s), ts.index(t)] = r
    M = ~np.isnan(R)
    X = np.where(M, R, 0.0)

    def unit(f):
        return f / math.sqrt(np.mean(f * f))

    f = unit(X.sum(0) / M.sum(0))
    for _ in range(rounds):
        b = (X * f).sum(1) / (M * f * f).sum(1)
        f = unit((X * b[:, None]).sum(0) / (M * (b * b)[:, None]).sum(0))
    b = (X * f).sum(1) / (M * f * f).sum(1)
    if b.sum() < 0:
        f, b = -f, -b
    fits = {}
    for i, s in enumerate(syms):
        x, y = f[M[i]], R[i][M[i]]
        n = len(x)
        sxx, syy, sxy = ((x - x.mean()) ** 2).sum(), ((y - y.mean()) ** 2).sum(), ((x - x.mean()) * (y - y.mean())).sum()
        b_ls = sxy / sxx
        a_ls = y.mean() - b_ls * x.mean()
        scale = math.sqrt(max(syy - sxy * sxy / sxx, 0.0) / n)
        d = k * scale if scale > 0 else 1e-12
        a, bb = a_ls, b_ls
        for _ in range(steps):
            u = y - a - bb * x
            w = (1 + (u / d) ** 2) ** -0.5
            psi, dpsi = u * w, w ** 3
            ga, gb = -psi.sum(), -(psi * x).sum()
            haa, hab, hbb = dpsi.sum(), (dpsi * x).sum(), (dpsi * x * x).sum()
            det = haa * hbb - hab * hab
            a, bb = a - (hbb * ga - hab * gb) / det, bb - (haa * gb - hab * ga) / det
        fits[s] = (n, b[i], a_ls, b_ls, a, bb)
    return dict(zip(ts, f)), fits


@pytest.fixture(scope="module")
def returns(spark):
    return spark.createDataFrame(
        returns_rows(), "source_system_name string, symbol_code string, bar_start_time timestamp, ret double"
    )


def test_fixed_point_and_newton_match_numpy(spark, returns):
    rounds, steps = 12, 6
    panel = factors.return_panel(returns)
    f, b, ran, step = factors.fixed_point_factor(panel, max_rounds=rounds, tol=0.0)
    assert ran == rounds and step > 0
    params, ran_steps = factors.newton_robust_loadings(panel, f, max_steps=steps, tol=0.0)
    assert ran_steps == steps
    want_f, want = numpy_model(returns_rows(), rounds, steps)
    got_f = {r["t"]: r["f"] for r in f.collect()}
    assert len(got_f) == len(want_f)
    for t, v in want_f.items():
        assert got_f[int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)] == pytest.approx(v, rel=1e-9, abs=1e-12)
    loadings = {r["symbol_code"]: r["b"] for r in b.collect()}
    got = {r["symbol_code"]: r for r in params.collect()}
    assert sorted(got) == sorted(want) == ["CLG30", "CLH30", "NGG30", "NGH30"]
    for s, (n, fl, a_ls, b_ls, a, bb) in want.items():
        r = got[s]
        assert r["n_obs"] == n
        assert loadings[s] == pytest.approx(fl, rel=1e-9)
        assert (r["a_ls"], r["b_ls"]) == pytest.approx((a_ls, b_ls), rel=1e-8, abs=1e-15)
        assert (r["a"], r["b"]) == pytest.approx((a, bb), rel=1e-8, abs=1e-15)


def test_robust_loading_resists_a_jump(spark, returns):
    out, factor = factors.nonlinear_factor_model(returns)
    rows = {r["symbol_code"]: r for r in out.collect()}
    short = rows.pop("HOG30")
    assert short["n_obs"] == 2 and short["beta_ls"] is None and short["factor_loading"] is None
    assert factor.where(F.col("factor").isNull()).count() == 0
    # The negatively loaded contract keeps its sign against the others.
    assert rows["NGG30"]["beta_robust"] < 0 < rows["CLG30"]["beta_robust"]
    assert all(r["newton_steps"] >= 1 and r["huber_delta"] > 0 for r in rows.values())
