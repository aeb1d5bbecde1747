"""Cases that once went wrong: dates of plain trees, constant series, list coverage."""

from __future__ import annotations

import os
from seatrace.plans.fleet_jobs import fleet_coverage_daily, fleet_ids
from seatrace.plans.log_jobs import vessel_day_speed
from seatrace.sources.text import read_raw_log, with_path_date


def test_tree_without_a_level_above_the_year_is_dated(spark, scratch):
    os.makedirs(f"{scratch}/2021/03/07")
    with open(f"{scratch}/2021/03/07/a.nm4", "w") as out:
        out.write("one\ntwo\n")
    rows = with_path_date(read_raw_log(spark, scratch)).orderBy("line_no").collect()
    assert [(r.value, str(r.line_date)) for r in rows] == [("one", "2021-03-07"), ("two", "2021-03-07")]


def test_coverage_has_every_list_on_every_date(spark, small):
    members = {}
    for r in fleet_ids(spark, small).collect():
        members.setdefault(r.list_name, set()).add(r.mmsi)
    heard = {}
    for r in vessel_day_speed(spark, small).collect():
        heard.setdefault(r.date, set()).add(r.mmsi)
    expected = {(name, date): (len(ids), len(ids & seen)) for name, ids in members.items() for date, seen in heard.items()}
    found = {(r.list_name, r.date): (r.members, r.seen) for r in fleet_coverage_daily(spark, small).collect()}
    assert found == expected
