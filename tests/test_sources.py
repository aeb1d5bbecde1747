"""Sources and sinks: text trees, id lists, CSV exports, stores and merges."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_same, spark_rows
from seatrace.plans import fleet_jobs, series_jobs
from seatrace.sources import files, text
from seatrace.operators import fleet as FL


def test_raw_log_tree_round_trip(spark, small, scratch):
    pdf = pd.read_parquet(f"{small}/ais_log.parquet").drop_duplicates(["path", "line_no"])
    pdf = pdf[~pdf["value"].str.contains("\n")]
    complete = pdf.groupby("path")["line_no"].agg(lambda s: sorted(s) == list(range(1, len(s) + 1)))
    pdf = pdf[pdf["path"].isin(complete[complete].index)].sort_values(["path", "line_no"])
    root = os.path.join(scratch, "logs")
    for path, g in pdf.groupby("path"):
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "w", newline="") as fh:
            fh.write("".join(v + "\n" for v in g["value"]))
    got = spark_rows(text.read_raw_log(spark, root, "ais/*/*/*/*"))
    expected = pdf[pdf["path"].str.count("/") == 4].to_dict("records")
    assert_same(got, expected, ["path", "line_no", "value"])
    dated = text.with_path_date(text.read_raw_log(spark, root, "ais/*/*/*/*")).first()
    assert dated.line_date is not None


def test_id_list_round_trip(spark, small, scratch):
    fleet = fleet_jobs.fleet_discovery(spark, small)
    out = os.path.join(scratch, "ids")
    files.write_id_list(fleet, out)
    back = FL.fleet_ids(text.read_id_list(spark, out + "/part-*", "found"))
    assert {r.mmsi for r in back.collect()} == {r.mmsi for r in fleet.collect()}


def test_activity_csv_round_trip(spark, medium, scratch):
    from pyspark.sql.types import _parse_datatype_string
    out = os.path.join(scratch, "activity")
    series_jobs.run_dashboard_activity_export(spark, medium, out)
    fleets = [d for d in os.listdir(out) if d.startswith("fleet=")]
    assert fleets and all(len([f for f in os.listdir(os.path.join(out, d))
                               if f.endswith(".csv")]) == 1 for d in fleets)
    for d in fleets:
        csv = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")][0]
        text_rows = open(os.path.join(out, d, csv)).read().splitlines()
        assert text_rows[0] == "date_text,avg_speed,slow_count,fast_count"
        assert text_rows[1:] == sorted(text_rows[1:])
    schema = _parse_datatype_string("date_text date, fast_count bigint, avg_speed double")
    back = files.read_series_csv(spark, out, schema, date_col="date_text")
    export = series_jobs.dashboard_activity_export(spark, medium)
    assert_same(spark_rows(back),
                spark_rows(export.select(F.to_date("date_text").alias("date_text"),
                                         "fast_count", "avg_speed")),
                ["date_text", "fast_count", "avg_speed"])


def test_merged_csv_skips_repeated_headers(spark, small, scratch):
    from pyspark.sql.types import _parse_datatype_string
    days = fleet_jobs.vessel_daily_positions(spark, small)
    out = os.path.join(scratch, "days")
    files.write_csv(days.repartition(3), out)
    merged = os.path.join(scratch, "merged.csv")
    with open(merged, "w") as fh:
        for part in sorted(p for p in os.listdir(out) if p.endswith(".csv")):
            fh.write(open(os.path.join(out, part)).read())
    schema = _parse_datatype_string(fleet_jobs.VESSEL_DAY_SCHEMA)
    frames = os.path.join(scratch, "frames")
    fleet_jobs.run_map_frames_export(spark, small, merged, frames)
    back = spark.read.json(frames)
    assert back.count() == fleet_jobs.map_frames_export(spark, small).count()
    reread = files.read_merged_csv(spark, merged, schema)
    assert_same(spark_rows(reread), spark_rows(days),
                ["date", "mmsi", "avg_lat", "avg_lng", "avg_cog", "avg_sog"], digits=6)


def test_quarantine_table(spark, small, scratch):
    from seatrace.plans import log_jobs
    out = os.path.join(scratch, "quarantine")
    counts = spark_rows(log_jobs.write_quarantine(spark, small, out))
    assert_same(counts, spark_rows(log_jobs.reject_quarantine(spark, small)),
                ["line_date", "reason", "lines"])
    stored = spark.read.parquet(out)
    assert set(stored.columns) >= {"path", "line_no", "value", "reason"}
    assert stored.filter(F.col("value").isNull()).count() == 0
