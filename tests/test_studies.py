"""Trips, idle maps, outlooks, backtests and forecasts of saved models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from seatrace.operators.var import one_step_errors
from seatrace.plans import fleet_jobs, model_jobs, series_jobs


@pytest.fixture(scope="module")
def fleet_days(spark, small):
    return {(r.mmsi, r.date): r for r in fleet_jobs.vessel_daily_positions_masked(spark, small).collect()}


def test_trips_lie_between_idle_spells(spark, small, fleet_days):
    spells, dates = defaultdict(list), defaultdict(list)
    for r in fleet_jobs.idle_spells(spark, small).collect():
        spells[r.mmsi].append((r.first_date, r.last_date))
    for mmsi, date in fleet_days:
        dates[mmsi].append(date)
    expected = {}
    for mmsi, found in spells.items():
        found.sort()
        for (_, leave), (arrive, _) in zip(found, found[1:]):
            between = sum(leave < d < arrive for d in dates[mmsi])
            if between:
                expected[mmsi, leave] = (arrive, between)
    rows = fleet_jobs.tanker_trips(spark, small).collect()
    assert {(r.mmsi, r.depart_date): (r.arrive_date, r.moving_days) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    for r in rows:
        a, b = fleet_days[r.mmsi, r.depart_date], fleet_days[r.mmsi, r.arrive_date]
        ends = [a.avg_lat, a.avg_lng, b.avg_lat, b.avg_lng]
        assert [r.from_lat, r.from_lng, r.to_lat, r.to_lng] == pytest.approx(ends)
        if None in ends:
            assert r.distance_km is None
            continue
        p, q = [np.array([math.cos(math.radians(u)) * math.cos(math.radians(v)),
                          math.cos(math.radians(u)) * math.sin(math.radians(v)), math.sin(math.radians(u))])
                for u, v in (ends[:2], ends[2:])]
        assert r.distance_km == pytest.approx(6371 * 2 * math.asin(min(1, np.linalg.norm(p - q) / 2)), abs=1e-3)


def test_idle_map_counts_idle_days(spark, small, fleet_days):
    expected = Counter((r.date.replace(day=1), math.floor(r.avg_lat), math.floor(r.avg_lng))
                       for r in fleet_days.values()
                       if r.avg_sog is not None and r.avg_sog <= 1 and None not in (r.avg_lat, r.avg_lng))
    rows = fleet_jobs.idle_tanker_map(spark, small).collect()
    assert {(r.month, r.lat_cell, r.lng_cell): r.idle_days for r in rows} == expected


def test_outlook_starts_from_the_fitted_model(spark, small):
    fits = defaultdict(dict)
    for r in series_jobs.var_fit(spark, small).collect():
        fits[r.fleet][r.equation, r.term] = r.coef
    last = {}
    for r in series_jobs.var_inputs(spark, small).orderBy("date").collect():
        last[r.fleet] = r
    rows = series_jobs.var_outlook(spark, small).orderBy("fleet", "step").collect()
    assert len(rows) == 10 * len(fits) > 0
    for r in rows:
        if r.step == 1:
            c, end = fits[r.fleet], last[r.fleet]
            assert r.last_date == end.date
            assert r.fast_count == pytest.approx(
                c["fast_count", "const"] + c["fast_count", "L1.adjusted_price"] * end.adjusted_price
                + c["fast_count", "L1.fast_count"] * end.fast_count)
    assert all(b.price_se >= a.price_se for a, b in zip(rows, rows[1:]) if a.fleet == b.fleet)


def test_backtest_fits_only_the_past(spark, small):
    rng = np.random.default_rng(3)
    y, x = rng.normal(size=130), rng.normal(size=130) + 60
    errors = one_step_errors(y, x, 100)
    z = np.column_stack([np.ones(119), y[:119], x[:119]])
    fit = np.linalg.lstsq(z, y[1:120], rcond=None)[0]
    assert errors[20][0] == pytest.approx(y[120] - fit @ [1, y[119], x[119]])
    assert len(one_step_errors(y, np.full(130, 61.37), 100)) == 0
    rows = series_jobs.activity_forecast_backtest(spark, small).collect()
    assert rows and all(r.n > 0 and r.rmse_full > 0 for r in rows)


def test_saved_models_score_both_counts(spark, small):
    rows = model_jobs.saved_model_forecast(spark, small).collect()
    assert {r.target for r in rows} == {"fast_count", "slow_count"}
    assert len({(r.fleet, r.target, r.date) for r in rows}) == len(rows)
    assert len({(r.fleet, r.target, r.saved_at) for r in rows}) == len({(r.fleet, r.target) for r in rows})
    assert all(math.isfinite(r.forecast) and math.isfinite(r.volatility) for r in rows)


def test_log_correlogram_has_every_pair(spark, small):
    lists = fleet_jobs.multi_fleet_daily_activity(spark, small).filter(
        "slow_count > 0 and fast_count > 0").select("list_name").distinct().count()
    markets = series_jobs.price_series_clean(spark, small).select("market").distinct().count()
    rows = series_jobs.log_price_correlogram(spark, small).collect()
    assert len(rows) == lists * markets * 3 * 30 > 0
    assert all(r.r is None or -1.000001 <= r.r <= 1.000001 for r in rows)
