"""Output steps of the jobs: CSV exports and the id-list round trip."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from helpers import assert_same, spark_rows
from seatrace.plans import fleet_jobs, model_jobs


def read_csv_parts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True))
    assert parts
    return pd.concat([pd.read_csv(p) for p in parts], ignore_index=True)


def test_daily_activity_csv(spark, small, scratch):
    out = os.path.join(scratch, "activity")
    result = spark_rows(fleet_jobs.run_daily_fleet_activity(spark, small, out))
    written = read_csv_parts(out)
    assert list(written.columns) == ["date", "avg_speed", "slow_count", "fast_count"]
    assert len(written) == len(result)
    with pytest.raises(Exception):
        fleet_jobs.run_daily_fleet_activity(spark, small, out)   # never overwrites


def test_discovered_fleet_round_trip(spark, small, scratch):
    ids, out = os.path.join(scratch, "ids"), os.path.join(scratch, "activity")
    result = spark_rows(fleet_jobs.run_discovered_fleet_activity(spark, small, ids, out))
    direct = spark_rows(fleet_jobs.discovered_fleet_activity(spark, small))
    cols = ["date", "avg_speed", "slow_count", "fast_count"]
    assert_same(result, direct, cols)
    lines = [line for p in glob.glob(os.path.join(ids, "part-*"))
             for line in open(p).read().splitlines()]
    assert sorted(int(x) for x in lines) == sorted(
        r.mmsi for r in fleet_jobs.fleet_discovery(spark, small).collect())
    assert len(read_csv_parts(out)) == len(direct)


def test_vessel_days_csv(spark, small, scratch):
    out = os.path.join(scratch, "days")
    result = spark_rows(fleet_jobs.run_vessel_daily_positions(spark, small, out))
    written = read_csv_parts(out)
    assert list(written.columns) == ["date", "mmsi", "avg_lat", "avg_lng", "avg_cog", "avg_sog"]
    assert len(written) == len(result)


def test_forecast_csv(spark, medium, scratch):
    out = os.path.join(scratch, "forecast")
    result = spark_rows(model_jobs.run_egarch_forecast(spark, medium, out))
    written = read_csv_parts(out)
    assert list(written.columns) == ["date", "forecast", "volatility"]
    assert len(written) == len(result) > 0
    assert written.notna().all().all()
