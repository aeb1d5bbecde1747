"""Vector autoregression per series, by least squares.

For ``K`` variables and ``p`` lags (one unless told otherwise), every equation
regresses ``y_t`` on ``[1, y_(t-1), ..., y_(t-p)]`` over consecutive rows.  The
sufficient statistics are the means and centred cross-products of the regressors
and targets, which are ordinary grouped aggregates (map-side combinable, one
pass); only the small solves run in Python, one row per series.

With ``n`` usable rows and ``m = K * p + 1`` regressors (Lütkepohl, 2005):
``B = (Z'Z)^-1 Z'Y``, ``S = E'E / (n - m)``, ``se_ij = sqrt((Z'Z)^-1_ii S_jj)``,
``L = ln det(E'E / n)``, ``loglik = -(n/2)(K ln 2pi + L + K)``, and the AIC,
BIC, HQIC and FPE criteria built on ``L``.  P-values are two-sided normal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.session import ship_with_tasks

ship_with_tasks(__name__)


def var_moments(df: DataFrame, cols: list[str], by: list[str] | None = None, lags: int = 1) -> DataFrame:
    """Per key: ``n``, means and centred cross-products for a fit with ``lags`` lags.

    Targets ``y_j`` are the columns at row ``t``, regressors ``x_i`` the same
    columns one row earlier, then two, and so on, over the rows in date order
    that have all of them.  Centring
    uses the means over those rows, which keeps the sums well conditioned.
    """
    keys = list(by or [])
    w = Window.partitionBy(*keys).orderBy("date")
    pairs = df.select(*keys, "date",
                      *[F.col(c).cast("double").alias(f"_y{j}") for j, c in enumerate(cols)],
                      *[F.lag(F.col(c).cast("double"), back + 1).over(w).alias(f"_x{back * len(cols) + j}")
                        for back in range(lags) for j, c in enumerate(cols)])
    pairs = pairs.filter(F.col(f"_x{len(cols) * (lags - 1)}").isNotNull())
    names = [f"_y{j}" for j in range(len(cols))] + [f"_x{j}" for j in range(len(cols) * lags)]
    whole = Window.partitionBy(*keys)
    centred = pairs.select(*keys, *[(F.col(v) - F.avg(v).over(whole)).alias(v) for v in names],
                           *[F.avg(v).over(whole).alias(f"m{v}") for v in names])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.first(f"m{v}").alias(f"m{v}") for v in names]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"s{a}{b}")
             for i, a in enumerate(names) for b in names[i:]]
    return centred.groupBy(*keys).agg(*aggs)


def _solve_var(rec: dict, k: int, lags: int = 1):
    """Coefficients, standard errors and residual cross-products of one series.

    Moments for more lags than ``lags`` will do; the further ones are not used.
    """
    n = int(rec["n"])
    q = k * lags
    m = q + 1
    if n <= m:
        return None

    def block(a: str, rows: int, b: str, columns: int) -> np.ndarray:
        return np.array([[rec[f"s{a}{i}{b}{j}"] if f"s{a}{i}{b}{j}" in rec else rec[f"s{b}{j}{a}{i}"]
                          for j in range(columns)] for i in range(rows)], float)

    sxx, sxy, syy = block("_x", q, "_x", q), block("_x", q, "_y", k), block("_y", k, "_y", k)
    size = np.sqrt(np.diag(sxx))
    if not np.isfinite(sxx).all() or not (size > 0).all() or np.linalg.matrix_rank(sxx / np.outer(size, size)) < q:
        return None
    inv_sxx = np.linalg.inv(sxx)
    slopes = inv_sxx @ sxy                                  # q x k: regressor i -> eq j
    mx = np.array([rec[f"m_x{i}"] for i in range(q)], float)
    my = np.array([rec[f"m_y{j}"] for j in range(k)], float)
    const = my - mx @ slopes
    eps = syy - sxy.T @ slopes                              # E'E, k x k
    eps = (eps + eps.T) / 2
    # (Z'Z)^-1 for Z = [1, X]: intercept block 1/n + mx' Sxx^-1 mx, slopes Sxx^-1.
    inv_diag = np.concatenate([[1.0 / n + mx @ inv_sxx @ mx], np.diag(inv_sxx)])
    sigma = np.diag(eps) / (n - m)
    return {"n": n, "m": m, "const": const, "slopes": slopes, "eps": eps,
            "inv_diag": inv_diag, "sigma": sigma}


def _criteria(fit: dict, k: int) -> dict | None:
    """Information criteria of a fit; nothing for a perfect one."""
    n, m = fit["n"], fit["m"]
    sign, big_l = np.linalg.slogdet(fit["eps"] / n)
    if sign <= 0:
        return None
    big_l, km = float(big_l), k * m
    return {"loglik": -(n / 2.0) * (k * math.log(2 * math.pi) + big_l + k), "aic": big_l + 2.0 * km / n,
            "bic": big_l + km * math.log(n) / n, "hqic": big_l + 2.0 * km * math.log(math.log(n)) / n,
            "fpe": ((n + m) / (n - m)) ** k * math.exp(big_l)}


def fit_var(df: DataFrame, cols: list[str], by: list[str] | None = None, lags: int = 1) -> DataFrame:
    """Coefficients: one row per ``(*by, equation, term)``.

    Terms are ``const``, ``L1.<col>`` and so on; columns ``coef, se, t, p``.  Series
    with no more rows than regressors or a singular regressor matrix are left out.
    """
    keys = list(by or [])
    moments = var_moments(df, cols, keys, lags)
    key_types = {f.name: f.dataType.simpleString() for f in moments.schema.fields
                 if f.name in keys}
    schema = ", ".join([f"{c} {key_types[c]}" for c in keys]
                       + ["equation string", "term string", "coef double", "se double",
                          "t double", "p double"])
    k = len(cols)
    terms = ["const"] + [f"L{back}.{c}" for back in range(1, lags + 1) for c in cols]

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fit = _solve_var(rec, k, lags)
                if fit is None:
                    continue
                coefs = np.vstack([fit["const"], fit["slopes"]])   # (k+1) x k
                for j, eq in enumerate(cols):
                    for i, term in enumerate(terms):
                        se = math.sqrt(max(fit["inv_diag"][i] * fit["sigma"][j], 0.0))
                        coef = float(coefs[i, j])
                        t = coef / se if se > 0 else None
                        p = math.erfc(abs(t) / math.sqrt(2.0)) if t is not None else None
                        rows.append({**{c: rec[c] for c in keys}, "equation": eq, "term": term,
                                     "coef": coef, "se": se, "t": t, "p": p})
            yield pd.DataFrame(rows, columns=[*keys, "equation", "term", "coef", "se", "t", "p"])

    return moments.mapInPandas(solve, schema)


def var_diagnostics(df: DataFrame, cols: list[str], by: list[str] | None = None, lags: int = 1) -> DataFrame:
    """Fit statistics per key: n, log-likelihood, AIC, BIC, HQIC, FPE, residual r."""
    keys = list(by or [])
    moments = var_moments(df, cols, keys, lags)
    key_types = {f.name: f.dataType.simpleString() for f in moments.schema.fields
                 if f.name in keys}
    schema = ", ".join([f"{c} {key_types[c]}" for c in keys]
                       + ["n bigint", "loglik double", "aic double", "bic double",
                          "hqic double", "fpe double", "resid_corr double"])
    k = len(cols)

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fit = _solve_var(rec, k, lags)
                if fit is None:
                    continue
                found, eps = _criteria(fit, k), fit["eps"]
                if found is None:
                    continue
                denom = math.sqrt(eps[0, 0] * eps[1, 1]) if k >= 2 else 0.0
                rows.append({**{c: rec[c] for c in keys}, "n": fit["n"], **found,
                             "resid_corr": float(eps[0, 1] / denom) if denom > 0 else None})
            yield pd.DataFrame(rows, columns=[*keys, "n", "loglik", "aic", "bic", "hqic", "fpe",
                                              "resid_corr"])

    return moments.mapInPandas(solve, schema)


def lag_order(df: DataFrame, cols: list[str], most: int = 10, by: list[str] | None = None) -> DataFrame:
    """Information criteria for 1 to ``most`` lags: one row per ``(*by, lags)``.

    All lags are fitted to the same target rows, so that their criteria compare.  The
    ``best_`` columns mark the least value of each, with the fewest lags if equal.
    Series that leave less than two rows beyond the regressors of ``most`` lags, or whose
    regressors depend on each other, are left out.
    """
    keys, names, k = list(by or []), ("aic", "bic", "hqic", "fpe"), len(cols)
    moments = var_moments(df, cols, keys, most)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in moments.schema.fields if f.name in keys]
                       + ["lags int", "n bigint", *(f"{c} double" for c in names), *(f"best_{c} boolean" for c in names)])

    def compare(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fits = [_solve_var(rec, k, lags) for lags in range(most, 0, -1)] if rec["n"] > k * most + 2 else [None]
                found = [_criteria(fit, k) for fit in reversed(fits) if fit]
                if len(found) < most or None in found:
                    continue
                best = {c: min(range(most), key=lambda i: found[i][c]) for c in names}
                rows += [[*(rec[c] for c in keys), i + 1, int(rec["n"]), *(f[c] for c in names), *(best[c] == i for c in names)]
                         for i, f in enumerate(found)]
            yield pd.DataFrame(rows, columns=[*keys, "lags", "n", *names, *(f"best_{c}" for c in names)])

    return moments.mapInPandas(compare, schema)


def var_outlook(df: DataFrame, cols: list[str], steps: int = 10, by: list[str] | None = None) -> DataFrame:
    """Forecasts of the ``steps`` rows after each series' end: ``(*by, step, last_date)``
    and, for every column, its forecast ``<col>`` and standard error ``<col>_se``.

    The error covariance grows by ``P_h = S + A P_(h-1) A'`` from ``P_0 = 0``.
    Series that ``fit_var`` leaves out are left out.
    """
    keys = list(by or [])
    last = df.groupBy(*keys).agg(F.max("date").alias("last_date"), *[
        F.max_by(F.col(c).cast("double"), "date").alias(f"end_{c}") for c in cols])
    joined = var_moments(df, cols, keys).join(last, keys)
    names = [*keys, "step", "last_date", *[n for c in cols for n in (c, f"{c}_se")]]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in joined.schema.fields if f.name in keys]
                       + ["step int", "last_date date"] + [f"{n} double" for n in names[len(keys) + 2:]])

    def project(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fit = _solve_var(rec, len(cols))
                if fit is None:
                    continue
                lag = fit["slopes"].T
                noise = fit["eps"] / (fit["n"] - fit["m"])
                value, spread = np.array([rec[f"end_{c}"] for c in cols]), np.zeros_like(noise)
                for step in range(1, steps + 1):
                    value, spread = fit["const"] + lag @ value, noise + lag @ spread @ lag.T
                    error = np.sqrt(np.diag(spread).clip(0))
                    rows.append([*[rec[c] for c in keys], step, rec["last_date"],
                                 *np.column_stack([value, error]).ravel()])
            yield pd.DataFrame(rows, columns=names)

    return joined.mapInPandas(project, schema)


def one_step_errors(y: np.ndarray, x: np.ndarray, first: int) -> np.ndarray:
    """Errors of three one-step predictions of ``y`` at each row from ``first`` (0-based) on.

    Columns: least squares on the previous ``y`` and ``x``, on the previous ``y``
    alone, and the previous ``y`` itself.  Each row has its own fit on the rows
    before it.  Rows whose regressors are linearly dependent are skipped.
    """
    errors = []
    for t in range(first, len(y)):
        target, past = y[1:t], np.column_stack([y[:t - 1], x[:t - 1]])
        centre, now = past.mean(0), np.array([y[t - 1], x[t - 1]])
        scale = np.abs(past - centre).max(0)
        if (scale <= 1e-12 * np.abs(past).max(0)).any():
            continue
        z, ahead = (past - centre) / scale, (now - centre) / scale
        if np.linalg.matrix_rank(z) < 2:
            continue
        own = z[:, :1]
        predicted = [target.mean() + ahead[:k] @ np.linalg.lstsq(r, target - target.mean(), rcond=None)[0]
                     for k, r in ((2, z), (1, own))]
        errors.append([y[t] - predicted[0], y[t] - predicted[1], y[t] - y[t - 1]])
    return np.array(errors).reshape(-1, 3)


def backtest(df: DataFrame, y: str, x: str, by: list[str], history: int = 100) -> DataFrame:
    """Per series, root mean squared errors of predictions from the data known at the time.

    ``n`` rows after the first ``history`` are predicted from the previous row's
    ``y`` and ``x`` (``rmse_full``), its ``y`` (``rmse_own``) and as unchanged
    (``rmse_naive``).  Series without a predicted row are left out.
    """
    rows = df.select(*by, "date", F.col(y).cast("double").alias("_y"), F.col(x).cast("double").alias("_x"))
    names = [*by, "n", "rmse_full", "rmse_own", "rmse_naive"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in by]
                       + ["n bigint", "rmse_full double", "rmse_own double", "rmse_naive double"])

    def test(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        errors = one_step_errors(pdf["_y"].to_numpy(), pdf["_x"].to_numpy(), history)
        found = [[*key, len(errors), *np.sqrt((errors ** 2).mean(0))]] if len(errors) else []
        return pd.DataFrame(found, columns=names)

    return rows.groupBy(*by).applyInPandas(test, schema)
