"""Series jobs against their reference SQL (DuckDB) and against NumPy/pandas."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from helpers import assert_same, spark_rows
from seatrace.plans import fleet_jobs, series_jobs

JOBS = {
    "activity_series_clean": series_jobs.activity_series_clean,
    "price_series_clean": series_jobs.price_series_clean,
    "activity_run_conflicts": series_jobs.activity_run_conflicts,
    "activity_gap_report": series_jobs.activity_gap_report,
    "rolling_variance": series_jobs.rolling_variance,
    "dashboard_activity_export": series_jobs.dashboard_activity_export,
    "var_inputs": series_jobs.var_inputs,
    "chart_traces": series_jobs.chart_traces,
    "fleet_ids": fleet_jobs.fleet_ids,
    "fleet_list_audit": fleet_jobs.fleet_list_audit,
}


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("fleet_activity", "price_quotes", "fleet_lists"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, row)) for row in rel.fetchall()], cols


@pytest.fixture(scope="module")
def activity(spark):
    return pd.DataFrame(spark_rows(series_jobs.activity_series_clean(spark, data_dir("sf0.01"))))


def acf_numpy(x, nlags):
    d = x - x.mean()
    s0 = float(d @ d)
    return [float(d[k:] @ d[:len(d) - k]) / s0 if s0 else None for k in range(min(nlags + 1, len(x)))]


def pacf_numpy(x, nlags):
    d = x - x.mean()
    n = len(x)
    g = np.array([d[j:] @ d[:n - j] / (n - j) for j in range(min(nlags + 1, n))])
    out = []
    for k in range(1, min(nlags + 1, n)):
        m = np.array([[g[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(float(np.linalg.solve(m, g[1:k + 1])[-1]))
    return out


def test_activity_autocorrelation(spark, activity):
    got = spark_rows(series_jobs.activity_autocorrelation(spark, data_dir("sf0.01")))
    for fleet, g in activity.groupby("fleet"):
        x = g.sort_values("date")["fast_count"].dropna().to_numpy(float)
        acf, pacf = acf_numpy(x, 40), pacf_numpy(x, 40)
        rows = sorted((r for r in got if r["fleet"] == fleet), key=lambda r: r["lag"])
        assert [r["lag"] for r in rows] == list(range(len(acf)))
        for r in rows:
            assert math.isclose(r["acf"], acf[r["lag"]], rel_tol=1e-9, abs_tol=1e-12)
            expected = 1.0 if r["lag"] == 0 else pacf[r["lag"] - 1]
            assert math.isclose(r["pacf"], expected, rel_tol=1e-7, abs_tol=1e-9)
            assert r["n"] == len(x)


def test_price_autocorrelation(spark):
    folder = data_dir("sf0.01")
    prices = pd.DataFrame(spark_rows(series_jobs.price_series_clean(spark, folder)))
    acf_rows = spark_rows(series_jobs.price_autocorrelation(spark, folder))
    pacf_rows = spark_rows(series_jobs.price_partial_autocorrelation(spark, folder))
    for market, g in prices.groupby("market"):
        x = g.sort_values("date")["adjusted_price"].dropna().to_numpy(float)
        acf, pacf = acf_numpy(x, 40), pacf_numpy(x, 40)
        for r in (r for r in acf_rows if r["market"] == market):
            assert math.isclose(r["acf"], acf[r["lag"]], rel_tol=1e-9, abs_tol=1e-12)
        for r in (r for r in pacf_rows if r["market"] == market):
            assert math.isclose(r["pacf"], pacf[r["lag"] - 1], rel_tol=1e-6, abs_tol=1e-9)


def with_returns(spark, folder):
    act = pd.DataFrame(spark_rows(series_jobs.activity_series_clean(spark, folder)))
    px = pd.DataFrame(spark_rows(series_jobs.price_series_clean(spark, folder)))
    px["ret"] = px["returns"] * 100
    return act.merge(px[["market", "date", "ret"]], on=["market", "date"], how="left")


def pearson(a, b):
    ok = a.notna() & b.notna()
    a, b = a[ok].astype(float), b[ok].astype(float)
    n = int(ok.sum())
    if n < 2 or a.std() == 0 or b.std() == 0:
        return None, n
    return float(np.corrcoef(a, b)[0, 1]), n


def test_correlation_matrix(spark):
    folder = data_dir("sf0.01")
    df = with_returns(spark, folder)
    got = spark_rows(series_jobs.activity_correlation_matrix(spark, folder))
    cols = sorted(["ret", "avg_speed", "slow_count", "fast_count"])
    expected = []
    for fleet, g in df.groupby("fleet"):
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                r, n = pearson(g[a], g[b])
                expected.append({"fleet": fleet, "col_a": a, "col_b": b, "r": r, "n": n})
    assert_same(got, expected, ["fleet", "col_a", "col_b", "r", "n"], digits=7)


def test_correlogram(spark):
    folder = data_dir("sf0.01")
    df = with_returns(spark, folder)
    got = spark_rows(series_jobs.price_activity_correlogram(spark, folder))
    expected = []
    for fleet, g in df.groupby("fleet"):
        g = g.sort_values("date")
        for m in ("avg_speed", "slow_count", "fast_count"):
            for k in range(1, 31):
                r, n = pearson(g["ret"].reset_index(drop=True),
                               g[m].shift(-k).reset_index(drop=True))
                expected.append({"fleet": fleet, "metric": m, "lead": k, "r": r, "n": n})
    assert_same(got, expected, ["fleet", "metric", "lead", "r", "n"], digits=7)


def test_fleet_pair_correlation(spark):
    folder = data_dir("sf0.1")
    act = pd.DataFrame(spark_rows(series_jobs.activity_series_clean(spark, folder)))
    got = {(r["market"], r["fleet_a"], r["fleet_b"]): r
           for r in spark_rows(series_jobs.fleet_pair_correlation(spark, folder))}
    ties = act.groupby("market")["fleet"].apply(lambda s: sorted(set(s)))
    expected = {}
    for market, fleets in ties.items():
        rows = act[(act.market == market) & act.fast_count.notna()]
        for i, a in enumerate(fleets):
            for b in fleets[i + 1:]:
                ja = rows[rows.fleet == a].set_index("date")["fast_count"]
                jb = rows[rows.fleet == b].set_index("date")["fast_count"]
                both = pd.concat([ja, jb], axis=1, join="inner")
                r, n = pearson(both.iloc[:, 0], both.iloc[:, 1]) if len(both) else (None, 0)
                expected[(market, a, b)] = (r, n)
    assert set(got) == set(expected)
    for key, (r, n) in expected.items():
        assert got[key]["n"] == n
        if r is None:
            assert got[key]["r"] is None
        else:
            assert math.isclose(got[key]["r"], r, rel_tol=1e-7, abs_tol=1e-9)
