"""Reports over the raw log and the clean series, each held against a plain loop."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict
from functools import lru_cache

import pandas as pd
import pytest

import brute
from conftest import data_dir
from helpers import assert_same, spark_rows
from seatrace.operators import decode as D
from seatrace.plans import fleet_jobs, log_jobs, series_jobs

FOLDERS = ["sf0.001", "odd"]


@lru_cache
def decoded(folder):
    rows = pd.read_parquet(f"{data_dir(folder)}/ais_log.parquet").to_dict("records")
    for row in rows:
        row["arrived_at"] = None if pd.isna(row["arrived_at"]) else row["arrived_at"].to_pydatetime()
    return brute.decode_log(rows)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.items()


def vessel_days(folder):
    """``{(date, vessel): raw reports}`` of dated position reports."""
    return {key: rows for key, rows in grouped(decoded(folder)["positions"], "date", "mmsi") if key[0]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_unavailable_values(spark, folder):
    codes = {"sog": ("sog", 1023), "lat": ("lat", 54_600_000), "lng": ("lng", 108_600_000),
             "cog": ("cog", 3600), "heading": ("true_heading", 511), "rot": ("rot", 128)}
    expected = [{"date": date, "reports": len(rows)}
                | {f"{name}_na": sum(r[field] == code for r in rows) for name, (field, code) in codes.items()}
                for (date,), rows in grouped(decoded(folder)["positions"], "date") if date]
    assert_same(spark_rows(log_jobs.unavailable_value_daily(spark, data_dir(folder))), expected,
                ["date", "reports", *(f"{name}_na" for name in codes)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_types(spark, folder):
    heads = [{"date": brute.path_date(m["path"]), **m["header"]} for m in decoded(folder)["messages"] if m.get("header")]
    expected = [{"date": date, "msg_type": kind, "messages": len(rows), "vessels": len({r["mmsi"] for r in rows})}
                for (date, kind), rows in grouped(heads, "date", "msg_type")]
    assert_same(spark_rows(log_jobs.message_type_daily_mix(spark, data_dir(folder))), expected,
                ["date", "msg_type", "messages", "vessels"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_receptions(spark, folder):
    valid = [line for line in decoded(folder)["lines"] if line["sentence"] is not None]
    expected = []
    for (date,), rows in grouped(valid, "line_date"):
        texts = len({r["sentence"] for r in rows})
        expected.append({"date": date, "valid_lines": len(rows), "distinct_sentences": texts, "repeated": len(rows) - texts})
    assert_same(spark_rows(log_jobs.duplicate_reception_daily(spark, data_dir(folder))),
                [r for r in expected if r["date"]], ["date", "valid_lines", "distinct_sentences", "repeated"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_audit(spark, folder):
    expected = []
    for (path,), rows in grouped(decoded(folder)["lines"], "path"):
        date = brute.path_date(path)
        arrivals = [r["arrived_at"].timestamp() for r in rows if r["arrived_at"]]
        end = date and datetime.datetime(date.year, date.month, date.day, tzinfo=datetime.timezone.utc).timestamp() + 86_400
        expected.append({
            "path": path, "line_date": date, "lines": len(rows), "valid": sum(r["sentence"] is not None for r in rows),
            "first_arrival": min(arrivals, default=None), "last_arrival": max(arrivals, default=None),
            "late_lines": sum(a >= end for a in arrivals) if date else 0, "no_arrival": len(rows) - len(arrivals)})
    found = log_jobs.file_ingest_audit(spark, data_dir(folder)).selectExpr(
        "* except (first_arrival, last_arrival)", "unix_micros(first_arrival) / 1e6 as first_arrival",
        "unix_micros(last_arrival) / 1e6 as last_arrival")
    assert_same(spark_rows(found), expected, list(expected[0]), digits=3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_speed_quantiles(spark, folder):
    lists = defaultdict(set)
    for row in spark_rows(fleet_jobs.fleet_ids(spark, data_dir(folder))):
        lists[row["mmsi"]].add(row["list_name"])
    speeds = defaultdict(list)
    for (date, mmsi), rows in vessel_days(folder).items():
        for name in lists[mmsi]:
            speeds[name, date].append(sum(r["sog"] for r in rows) / (10 * len(rows)))
    found = {(r["list_name"], r["date"]): r for r in spark_rows(fleet_jobs.approx_fleet_speed_quantiles(spark, data_dir(folder)))}
    assert {key: r["n"] for key, r in found.items()} == {key: len(values) for key, values in speeds.items()}
    for key, values in speeds.items():
        values.sort()
        for column, q in ("p50", 0.5), ("p90", 0.9):
            rank, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            near = [v for k, v in enumerate(values, 1) if abs(k - rank) <= slack]
            assert any(math.isclose(found[key][column], v, abs_tol=1e-9) for v in near), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_activity_by_ship_type(spark, folder):
    latest = {}
    for voyage in sorted((v for v in decoded(folder)["voyages"] if v["date"]), key=lambda v: (v["date"], v["path"], v["line_no"])):
        latest[voyage["mmsi"]] = voyage["ship_type"] // 10 * 10
    counts = defaultdict(Counter)
    for (date, mmsi), rows in vessel_days(folder).items():
        if mmsi in latest:
            counts[latest[mmsi], date][sum(r["sog"] for r in rows) <= 10 * len(rows)] += 1
    expected = [{"type_group": group, "date": date, "n_vessels": c.total(), "slow_count": c[True], "fast_count": c[False]}
                for (group, date), c in counts.items()]
    assert_same(spark_rows(fleet_jobs.ship_type_daily_activity(spark, data_dir(folder))), expected,
                ["type_group", "date", "n_vessels", "slow_count", "fast_count"])


def test_activity_by_ship_type_decodes_the_log_once(spark, monkeypatch):
    decodes, messages = [], D.messages
    monkeypatch.setattr(D, "messages", lambda log: decodes.append(log) or messages(log))
    fleet_jobs.ship_type_daily_activity(spark, data_dir(FOLDERS[0]))
    assert len(decodes) == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_destinations(spark, folder):
    tankers = [v for v in decoded(folder)["voyages"] if v["date"] and 80 <= v["ship_type"] < 90]
    expected = [{"date": date, "dest": dest, "tankers": len({r["mmsi"] for r in rows}), "reports": len(rows)}
                for (date, dest), rows in grouped(tankers, "date", "dest")]
    assert_same(spark_rows(fleet_jobs.voyage_destination_daily(spark, data_dir(folder))), expected,
                ["date", "dest", "tankers", "reports"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_rows_left_out_of_the_clean_series(spark, folder):
    for left_out, clean, raw, keys in (
            (series_jobs.activity_conflicts_dropped, series_jobs.activity_series_clean, "fleet_activity", ["fleet", "date"]),
            (series_jobs.restated_price_keys, series_jobs.price_series_clean, "price_quotes", ["market", "date"])):
        dropped = spark_rows(left_out(spark, data_dir(folder)))
        kept = {tuple(r[k] for k in keys) for r in spark_rows(clean(spark, data_dir(folder)))}
        gone = {tuple(r[k] for k in keys) for r in dropped}
        assert len(gone) == len(dropped) and all(r["versions"] > 1 for r in dropped)
        # Every dated key of the raw table is in exactly one of the two.
        parsed = {"fleet_activity": series_jobs.S.parse_activity, "price_quotes": series_jobs.S.parse_prices}[raw]
        table = parsed(spark.read.parquet(f"{data_dir(folder)}/{raw}.parquet")).select(*keys).distinct()
        assert not kept & gone
        assert kept | gone == {tuple(r[k] for k in keys) for r in spark_rows(table.na.drop())}
