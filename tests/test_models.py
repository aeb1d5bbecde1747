"""VAR and ARX-EGARCH: closed-form and NumPy checks, and parameter recovery on
series simulated from known parameters."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same, spark_rows
from seatrace.operators import egarch as E
from seatrace.operators import var as V
from seatrace.plans import model_jobs, series_jobs


def test_var_matches_numpy(spark):
    folder = data_dir("sf0.1")
    inputs = pd.DataFrame(spark_rows(series_jobs.var_inputs(spark, folder)))
    fit = spark_rows(series_jobs.var_fit(spark, folder))
    diag = {r["fleet"]: r for r in spark_rows(series_jobs.var_diagnostics(spark, folder))}
    for fleet, g in inputs.groupby("fleet"):
        y = g.sort_values("date")[["adjusted_price", "fast_count"]].to_numpy(float)
        z = np.column_stack([np.ones(len(y) - 1), y[:-1]])
        target = y[1:]
        b, *_ = np.linalg.lstsq(z, target, rcond=None)
        e = target - z @ b
        n, k, m = len(target), 2, 3
        sigma = e.T @ e / (n - m)
        inv = np.linalg.inv(z.T @ z)
        rows = {(r["equation"], r["term"]): r for r in fit if r["fleet"] == fleet}
        terms = ["const", "L1.adjusted_price", "L1.fast_count"]
        for j, eq in enumerate(["adjusted_price", "fast_count"]):
            for i, term in enumerate(terms):
                r = rows[(eq, term)]
                assert math.isclose(r["coef"], b[i, j], rel_tol=1e-7, abs_tol=1e-9)
                se = math.sqrt(inv[i, i] * sigma[j, j])
                assert math.isclose(r["se"], se, rel_tol=1e-6)
                assert math.isclose(r["p"], math.erfc(abs(b[i, j] / se) / math.sqrt(2)),
                                    rel_tol=1e-5, abs_tol=1e-12)
        big_l = np.log(np.linalg.det(e.T @ e / n))
        d = diag[fleet]
        assert d["n"] == n
        assert math.isclose(d["loglik"], -(n / 2) * (k * math.log(2 * math.pi) + big_l + k),
                            rel_tol=1e-8)
        assert math.isclose(d["aic"], big_l + 2 * k * m / n, rel_tol=1e-8, abs_tol=1e-10)
        assert math.isclose(d["bic"], big_l + k * m * math.log(n) / n, rel_tol=1e-8,
                            abs_tol=1e-10)
        assert math.isclose(d["resid_corr"], np.corrcoef(e.T)[0, 1], rel_tol=1e-7,
                            abs_tol=1e-10)


def simulate(theta, n, seed):
    """A series drawn from the model with known parameters, for the test."""
    rng = np.random.default_rng(seed)
    c, phi, b1, b2, omega, alpha, gamma, beta = theta
    price = 50 + np.cumsum(rng.normal(0, 0.5, n))
    slow = rng.integers(100, 200, n).astype(float)
    y = np.zeros(n)
    y[0] = 300.0
    h = omega / (1 - beta)
    z_prev = 0.0
    for t in range(1, n):
        if t > 1:
            h = omega + alpha * (abs(z_prev) - math.sqrt(2 / math.pi)) + gamma * z_prev + beta * h
        z = rng.standard_normal()
        y[t] = c + phi * y[t - 1] + b1 * price[t] + b2 * slow[t] + math.exp(h / 2) * z
        z_prev = z
    return y, price, slow


def test_egarch_recovers_parameters():
    truth = (20.0, 0.6, 1.5, 0.3, 0.2, 0.15, -0.1, 0.9)
    y, price, slow = simulate(truth, 3000, seed=7)
    fit = E.fit_series(y, price, slow)
    assert fit["converged"]
    got = [fit[p] for p in E.PARAMS]
    assert abs(got[1] - truth[1]) < 0.05 and abs(got[7] - truth[7]) < 0.08
    assert abs(got[2] - truth[2]) < 0.3 and abs(got[3] - truth[3]) < 0.1
    # The reported likelihood is the model's at the reported parameters.
    ll = E.loglik(np.array(got), y, price, slow)[0]
    assert math.isclose(ll, fit["loglik"], rel_tol=1e-9)
    # It beats the constant-variance fit (beta = alpha = gamma = 0).
    design = np.column_stack([np.ones(len(y) - 1), y[:-1], price[1:], slow[1:]])
    coef, *_ = np.linalg.lstsq(design, y[1:], rcond=None)
    var = np.mean((y[1:] - design @ coef) ** 2)
    flat = np.concatenate([coef, [math.log(var), 0, 0, 0]])
    assert fit["loglik"] > E.loglik(flat, y, price, slow)[0]
    # And no nearby point is better.
    theta = np.array(got)
    for i in range(8):
        for step in (-1e-3, 1e-3):
            probe = theta.copy()
            probe[i] += step * max(1.0, abs(theta[i]))
            assert E.loglik(probe, y, price, slow)[0] <= fit["loglik"] + 1e-6


def test_series_fitted_at_once_do_not_touch_each_other():
    series = [simulate((10, 0.4, 0.5, 0.1, 0.2, 0.15, -0.1, 0.9), n, seed=n) for n in (60, 20, 90, 45, 70)]
    fits = E.fit_many(series)
    assert [f["n"] for f in fits] == [59, 19, 89, 44, 69] and fits[1]["c"] is None
    assert fits[2]["loglik"] == E.fit_series(*series[2])["loglik"]


def test_likelihood_gradient_matches_differences():
    series = simulate((10, 0.4, 0.5, 0.1, 0.2, 0.15, -0.1, 0.9), 150, seed=5)
    theta = np.array([[9, 0.45, 0.4, 0.12, 0.3, 0.1, -0.05, 0.8], [11, 0.3, 0.6, 0.1, 0.1, 0.2, 0.1, 0.5]])
    value, slope = E.loglik_gradient(theta, *series)
    assert np.allclose(value, E.loglik(theta, *series), rtol=1e-12)
    for k, step in enumerate(1e-6 * np.eye(8)):
        change = E.loglik(theta + step, *series) - E.loglik(theta - step, *series)
        assert np.allclose(slope[:, k], change / 2e-6, rtol=1e-4, atol=1e-4)


def test_egarch_short_series_not_converged():
    y, price, slow = simulate((1, 0.5, 0, 0, 0.1, 0.1, 0, 0.5), 20, seed=1)
    fit = E.fit_series(y, price, slow)
    assert fit["converged"] is False and fit["c"] is None and fit["n"] == 19


def test_egarch_jobs(spark):
    folder = data_dir("sf0.01")
    inputs = pd.DataFrame(spark_rows(model_jobs.egarch_model_inputs(spark, folder)))
    fits = {r["fleet"]: r for r in spark_rows(model_jobs.egarch_fit(spark, folder))}
    for fleet, g in inputs.groupby("fleet"):
        g = g.sort_values("date")
        f = fits[fleet]
        assert f["n"] == len(g) - 1
        if f["omega"] is None:
            continue
        assert abs(f["beta"]) < 1
        theta = np.array([f[p] for p in E.PARAMS])
        ll = E.loglik(theta, *(g[c].to_numpy(float) for c in ("y", "price", "slow")))[0]
        assert math.isclose(ll, f["loglik"], rel_tol=1e-6)
        assert math.isclose(f["aic"], 16 - 2 * f["loglik"], rel_tol=1e-9)


def test_forecast_with_fixed_parameters(spark):
    """Forecast scoring against pandas, with a parameter table given by the test."""
    rows = []
    rng = np.random.default_rng(3)
    start = datetime.date(2021, 1, 1)
    for i in range(200):
        rows.append(("F", start + datetime.timedelta(days=i), float(rng.normal(50, 2)),
                     int(rng.integers(200, 400)), int(rng.integers(100, 200)),
                     None if i >= 197 else int(rng.integers(200, 400))))
    inputs = spark.createDataFrame(rows, "fleet string, date date, price double, y long, "
                                         "slow long, y_ahead long")
    theta = dict(zip(E.PARAMS, (10.0, 0.5, 1.0, 0.2, 0.3, 0.1, -0.05, 0.8)))
    params = spark.createDataFrame([("F", *theta.values())],
                                   "fleet string, " + ", ".join(f"{p} double" for p in E.PARAMS))
    got = spark_rows(E.score_forecasts(inputs, params, by=["fleet"]))
    pdf = pd.DataFrame(rows, columns=["fleet", "date", "price", "y", "slow", "y_ahead"])
    t = theta
    pdf["resid"] = pdf.y - t["c"] - t["phi"] * pdf.y.shift(1) - t["b1"] * pdf.price - t["b2"] * pdf.slow
    pdf = pdf[pdf.y_ahead.notna()].reset_index(drop=True)
    mean = t["c"] + t["phi"] * pdf.y_ahead + t["b1"] * pdf.price + t["b2"] * pdf.slow
    v = pdf.y.astype(float).rolling(80).var()
    e = pdf.resid / v
    var = np.exp(t["omega"] + t["alpha"] * (e.abs() - math.sqrt(2 / math.pi))
                 + t["gamma"] * e.abs() + t["beta"] * np.log(v))
    pdf["forecast"], pdf["volatility"] = mean.shift(1), np.sqrt(var.shift(1))
    expected = pdf.dropna(subset=["forecast", "volatility"])
    assert len(got) == len(expected) == 200 - 3 - 80
    by_date = {r["date"]: r for r in got}
    for r in expected.itertuples():
        assert math.isclose(by_date[r.date]["forecast"], r.forecast, rel_tol=1e-9)
        assert math.isclose(by_date[r.date]["volatility"], r.volatility, rel_tol=1e-7)


def test_var_operator_leaves_out_short_series(spark):
    rows = [("A", datetime.date(2021, 1, d), float(d), float(d * d)) for d in range(1, 4)]
    df = spark.createDataFrame(rows, "k string, date date, a double, b double")
    assert V.fit_var(df, ["a", "b"], ["k"]).count() == 0


def fixed_parameters(monkeypatch):
    """Let the jobs take these parameters for every fleet instead of searching for them."""
    theta = dict(zip(E.PARAMS, (10.0, 0.5, 1.0, 0.2, 4.0, 0.1, -0.05, 0.5)))

    def fit(inputs, by):
        return inputs.select(*by).distinct().selectExpr("*", *(f"double({value}) as {p}" for p, value in theta.items()))

    monkeypatch.setattr(E, "fit_arx_egarch", fit)
    return theta


def test_residual_job_follows_the_recursion(spark, small, monkeypatch):
    t = fixed_parameters(monkeypatch)
    found = {(r["fleet"], r["date"]): r for r in spark_rows(model_jobs.egarch_residuals(spark, small))}
    inputs = pd.DataFrame(spark_rows(model_jobs.egarch_model_inputs(spark, small)))
    assert len(found) == len(inputs) > 0
    for fleet, g in inputs.groupby("fleet"):
        rows = list(g.sort_values("date").itertuples())
        assert math.isnan(found[fleet, rows[0].date]["residual"] or math.nan)
        e = [row.y - t["c"] - t["phi"] * before.y - t["b1"] * row.price - t["b2"] * row.slow for before, row in zip(rows, rows[1:])]
        # The variance starts from the first 75 residuals, each weighing 6 % less than the one before.
        weights = [0.94 ** k for k in range(min(75, len(e)))]
        h = math.log(sum(w * x ** 2 for w, x in zip(weights, e)) / sum(weights))
        for row, x in zip(rows[1:], e):
            assert math.isclose(found[fleet, row.date]["residual"], x, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(found[fleet, row.date]["volatility"], math.exp(h / 2), rel_tol=1e-9)
            z = x / math.exp(h / 2)
            h = t["omega"] + t["alpha"] * (abs(z) - math.sqrt(2 / math.pi)) + t["gamma"] * z + t["beta"] * h


def test_idle_forecast_is_the_moving_forecast_of_swapped_counts(spark, small, scratch, monkeypatch):
    fixed_parameters(monkeypatch)
    activity = pd.read_parquet(f"{small}/fleet_activity.parquet")
    activity.rename(columns={"slow_count": "fast_count", "fast_count": "slow_count"}).to_parquet(f"{scratch}/fleet_activity.parquet")
    pd.read_parquet(f"{small}/price_quotes.parquet").to_parquet(f"{scratch}/price_quotes.parquet")
    idle = spark_rows(model_jobs.idle_count_forecast_job(spark, small))
    assert idle
    assert_same(idle, spark_rows(model_jobs.egarch_forecast_job(spark, scratch)), ["fleet", "date", "forecast", "volatility"], 6)
    moving = spark_rows(model_jobs.egarch_forecast_job(spark, small))
    assert {r["forecast"] for r in idle} != {r["forecast"] for r in moving}


def test_fits_are_dealt_evenly_over_tasks(spark):
    rows = spark.range(120).selectExpr("'fleet ' || id AS fleet", "date'2021-01-01' AS date", "id AS y", "1.0 AS price", "id AS slow")
    fits = E.fit_arx_egarch(rows, by=["fleet"]).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    slots = 3 * spark.sparkContext.defaultParallelism
    assert fits.sum() == 120 and len(fits) == slots and fits.max() <= 120 / slots + 2
