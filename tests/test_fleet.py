"""Fleet and vessel-day jobs against pandas computations on the plain decoder's output."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

import brute
from conftest import data_dir
from helpers import assert_same, spark_rows
from seatrace.plans import fleet_jobs, log_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ref(request):
    folder = data_dir(request.param)
    log = pd.read_parquet(f"{folder}/ais_log.parquet").to_dict("records")
    for r in log:
        if pd.isna(r["arrived_at"]):
            r["arrived_at"] = None
    decoded = brute.decode_log(log)
    lists = pd.read_parquet(f"{folder}/fleet_lists.parquet")
    return folder, decoded, lists


def member_ids(lists, name=None):
    ids = set()
    for rec in lists.itertuples():
        if name is not None and rec.list_name != name:
            continue
        v = re.sub(r"^[ \t\r]+|[ \t\r]+$", "", rec.value)
        if re.fullmatch(r"[0-9]+", v) and int(v) < 2 ** 63:
            ids.add((rec.list_name, int(v)))
    return ids


def vessel_days(positions, members=None):
    df = pd.DataFrame(positions)
    df = df[df["date"].notna()]
    if members is not None:
        df = df[df["mmsi"].isin(members)]
    return df.groupby(["date", "mmsi"]).agg(n=("sog", "size"), sog_sum=("sog", "sum"),
                                            lat=("lat", "sum"), lng=("lng", "sum"),
                                            cog=("cog", "sum")).reset_index()


def test_fleet_ids(spark, ref):
    folder, _, lists = ref
    got = {(r.list_name, r.mmsi) for r in fleet_jobs.fleet_ids(spark, folder).collect()}
    assert got == member_ids(lists)


def test_fleet_list_audit(spark, ref):
    folder, _, lists = ref
    got = {r.list_name: r for r in fleet_jobs.fleet_list_audit(spark, folder).collect()}
    for name, group in lists.groupby("list_name"):
        ids = [int(v.strip(" \t\r")) for v in group["value"]
               if re.fullmatch(r"[0-9]+", v.strip(" \t\r"))]
        r = got[name]
        assert (r.lines, r.id_lines, r.distinct_ids, r.repeated_ids, r.other_lines) == \
            (len(group), len(ids), len(set(ids)), len(ids) - len(set(ids)),
             len(group) - len(ids))


def test_daily_fleet_activity(spark, ref):
    folder, decoded, lists = ref
    members = {m for _, m in member_ids(lists, "tankers_2021")}
    days = vessel_days(decoded["positions"], members)
    days["speed"] = days["sog_sum"] / (10.0 * days["n"])
    days["slow"] = days["sog_sum"] <= 10 * days["n"]
    expected = []
    for date, g in days.groupby("date"):
        slow, fast = int(g["slow"].sum()), int((~g["slow"]).sum())
        if slow and fast:
            expected.append({"date": date, "avg_speed": g["speed"].mean(), "slow_count": slow,
                             "fast_count": fast})
    got = spark_rows(fleet_jobs.daily_fleet_activity(spark, folder))
    assert_same(got, expected, ["date", "avg_speed", "slow_count", "fast_count"])


def test_vessel_daily_positions(spark, ref):
    folder, decoded, lists = ref
    members = {m for _, m in member_ids(lists, "tankers_2021")}
    days = vessel_days(decoded["positions"], members)
    expected = [{"date": r.date, "mmsi": r.mmsi, "avg_lat": r.lat / r.n / 600000,
                 "avg_lng": r.lng / r.n / 600000, "avg_cog": r.cog / r.n / 10,
                 "avg_sog": r.sog_sum / r.n / 10} for r in days.itertuples()]
    got = spark_rows(fleet_jobs.vessel_daily_positions(spark, folder))
    assert_same(got, expected, ["date", "mmsi", "avg_lat", "avg_lng", "avg_cog", "avg_sog"])


def test_multi_fleet_zero_counts_kept(spark, ref):
    folder, decoded, lists = ref
    expected = []
    for name in lists["list_name"].unique():
        members = {m for _, m in member_ids(lists, name)}
        days = vessel_days(decoded["positions"], members)
        slow = days["sog_sum"] <= 10 * days["n"]
        for date, g in days.assign(slow=slow).groupby("date"):
            expected.append({"list_name": name, "date": date,
                             "avg_speed": (g["sog_sum"] / (10.0 * g["n"])).mean(),
                             "slow_count": int(g["slow"].sum()),
                             "fast_count": int((~g["slow"]).sum())})
    got = spark_rows(fleet_jobs.multi_fleet_daily_activity(spark, folder))
    assert_same(got, expected, ["list_name", "date", "avg_speed", "slow_count", "fast_count"])


def test_vessel_day_speed_and_distinct(spark, ref):
    folder, decoded, _ = ref
    days = vessel_days(decoded["positions"])
    expected = [{"date": r.date, "mmsi": r.mmsi, "n_reports": r.n,
                 "avg_sog": r.sog_sum / (10.0 * r.n)} for r in days.itertuples()]
    got = spark_rows(log_jobs.vessel_day_speed(spark, folder))
    assert_same(got, expected, ["date", "mmsi", "n_reports", "avg_sog"])
    per_day = days.groupby("date").agg(vessels=("mmsi", "nunique"), reports=("n", "sum"))
    exact = {r.date: (r.vessels, r.reports)
             for r in log_jobs.daily_distinct_vessels(spark, folder).collect()}
    assert exact == {d: (int(v.vessels), int(v.reports)) for d, v in per_day.iterrows()}
    approx = {r.date: r.approx_vessels
              for r in log_jobs.approx_daily_distinct_vessels(spark, folder).collect()}
    for d, (v, _) in exact.items():
        assert abs(approx[d] - v) <= (0.02 * v + 1 if v < 100 else 0.15 * v)


def test_top_reporting_vessels(spark, ref):
    folder, decoded, _ = ref
    counts = pd.DataFrame(decoded["positions"]).groupby("mmsi").size()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = log_jobs.top_reporting_vessels(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.mmsi, r.reports) for r in got] == \
        [(i + 1, m, int(c)) for i, (m, c) in enumerate(ranked)]
    assert math.isclose(got[0].share, ranked[0][1] / counts.sum())
    approx = {r.mmsi: r.est_reports for r in log_jobs.approx_top_vessels(spark, folder).collect()}
    kth = ranked[-1][1]
    for m, c in counts.items():
        if c >= 1.05 * kth:
            assert m in approx
    for m, est in approx.items():
        assert abs(est - counts[m]) <= 0.01 * counts[m] and counts[m] >= 0.95 * kth


def test_idle_spells(spark, ref):
    import datetime
    folder, decoded, lists = ref
    members = {m for _, m in member_ids(lists, "tankers_2021")}
    days = vessel_days(decoded["positions"], members)
    days = days[days["sog_sum"] <= 10 * days["n"]].sort_values(["mmsi", "date"])
    expected = []
    for mmsi, g in days.groupby("mmsi"):
        spell = []
        for r in g.itertuples():
            if spell and r.date - spell[-1][0] != datetime.timedelta(days=1):
                expected.append(spell)
                spell = []
            spell.append((r.date, r.sog_sum / (10.0 * r.n), mmsi))
        if spell:
            expected.append(spell)
    rows = [{"mmsi": s[0][2], "first_date": s[0][0], "last_date": s[-1][0],
             "days": (s[-1][0] - s[0][0]).days + 1,
             "avg_speed": sum(x[1] for x in s) / len(s)} for s in expected]
    got = spark_rows(fleet_jobs.idle_spells(spark, folder))
    assert_same(got, rows, ["mmsi", "first_date", "last_date", "days", "avg_speed"])


def test_frames(spark, small):
    frames = fleet_jobs.map_frames_export(spark, small).orderBy("date").collect()
    assert all(f.n_ships == len(f.ships) for f in frames)
    assert all([s.mmsi for s in f.ships] == sorted(s.mmsi for s in f.ships) for f in frames)
    sampled = fleet_jobs.sampled_map_frames(spark, small).orderBy("date").collect()
    assert [s.date for s in sampled] == [f.date for i, f in enumerate(frames) if i % 7 == 1]
    assert all((s.highlight_end - s.highlight_start).days == 3 for s in sampled)
