"""Raw log trees, CSV folders with mixed headers, and autoregressions with several lags."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_same, spark_rows
from seatrace.operators import decode as D
from seatrace.operators import fleet as FL
from seatrace.operators import var as V
from seatrace.plans import fleet_jobs, log_jobs, series_jobs
from seatrace.sources import files, text
from seatrace.sources.tables import read_fleet_lists


def write(root, path, data):
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    with open(os.path.join(root, path), "w", newline="") as fh:
        fh.write(data)


def test_lines_are_numbered_across_splits_and_line_ends(spark, scratch, monkeypatch):
    texts = {"2021/02/03/a.nm4": "one\r\ntwo\rthree\n\nfive", "2021/02/03/empty.nm4": "",
             "2021/2/3/b.nm4": "".join(f"line {i}\r\n" for i in range(3000)), "incoming/c.nm4": "x\n" * 7}
    for path, data in texts.items():
        write(scratch, path, data)
    expected = {(p, i, v) for p, t in texts.items() for i, v in enumerate(re.split(r"\r\n|\r|\n", t), 1)
                if v or i < len(re.split(r"\r\n|\r|\n", t))}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        for limit in (200_000, 0):
            monkeypatch.setattr(text, "SPLITS_IN_MEMORY", limit)
            lines = text.read_raw_log(spark, scratch, None, line_sep=None)
            assert {tuple(r) for r in lines.collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_activity_of_a_tree_equals_that_of_its_lines(spark, small, scratch):
    log = pd.read_parquet(f"{small}/log_files.parquet")
    for path, data in zip(log["path"], log["text"]):
        write(os.path.join(scratch, "logs"), path, data)
    lines = [(p, i, v) for p, t in zip(log["path"], log["text"]) for i, v in enumerate(re.split(r"\r\n|\r|\n", t), 1)]
    fleet = FL.fleet_members(read_fleet_lists(spark, small), fleet_jobs.DEFAULT_FLEET)
    reports = D.decoded_positions(spark.createDataFrame(lines, "path string, line_no long, value string"), fields=["sog"])
    speeds = FL.daily_vessel_speed(FL.restrict_to_fleet(reports.withColumnRenamed("line_date", "date"), fleet))
    found = fleet_jobs.run_log_tree_activity(spark, os.path.join(scratch, "logs"), fleet, os.path.join(scratch, "csv"))
    columns = ["date", "avg_speed", "slow_count", "fast_count"]
    assert found.columns == columns and found.count() > 0
    assert_same(spark_rows(found), spark_rows(FL.daily_activity(speeds, 1.0)), columns)


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    write(scratch, "day/a.csv", "date,slow,fast\n2021/02/03,1,2\n")
    write(scratch, "day/b.csv", "fast,date,slow\n4,2021-02-04,3\n")
    write(scratch, "day/c.csv", "date,slow\n2021/02/05,5\ndate,slow\n2021/02/06,6\n")
    schema = spark.createDataFrame([], "date date, slow int, fast int").schema
    rows = {(str(r.date), r.slow, r.fast) for r in files.read_merged_csv(spark, f"{scratch}/day", schema).collect()}
    assert rows == {("2021-02-03", 1, 2), ("2021-02-04", 3, 4), ("2021-02-05", 5, None), ("2021-02-06", 6, None)}
    series = files.read_series_csv(spark, f"{scratch}/day/[ab].csv", schema).collect()
    assert {(r.slow, r.fast) for r in series} == {(1, 2), (3, 4)}


def plain_fit(y, lags, skip):
    rows = np.arange(skip, len(y))
    z = np.column_stack([np.ones(len(rows)), *(y[rows - back] for back in range(1, lags + 1))])
    coef, *_ = np.linalg.lstsq(z, y[rows], rcond=None)
    e = y[rows] - z @ coef
    return coef, np.log(np.linalg.det(e.T @ e / len(rows))), len(rows), z.shape[1]


def test_autoregressions_with_several_lags(spark, medium):
    inputs = series_jobs.var_inputs(spark, medium).cache()
    cols = ["adjusted_price", "fast_count"]
    series = {k: g.sort_values("date")[cols].to_numpy(float) for k, g in inputs.toPandas().groupby("fleet")}
    for lags in (1, 2, 5):
        found = V.fit_var(inputs, cols, ["fleet"], lags).toPandas()
        assert set(found["fleet"]) == set(series)
        for fleet, own in found.groupby("fleet"):
            coef, *_ = plain_fit(series[fleet], lags, lags)
            terms = ["const", *(f"L{back}.{c}" for back in range(1, lags + 1) for c in cols)]
            table = own.pivot(index="term", columns="equation", values="coef").loc[terms, cols].to_numpy()
            np.testing.assert_allclose(table, coef, rtol=1e-5, atol=1e-6)
    orders = V.lag_order(inputs, cols, 10, ["fleet"]).toPandas()
    assert len(orders) == 10 * len(series)
    for fleet, own in orders.groupby("fleet"):
        own = own.sort_values("lags")
        fits = [plain_fit(series[fleet], lags, 10) for lags in range(1, 11)]
        bic = [level + 2 * m * np.log(n) / n for _, level, n, m in fits]
        np.testing.assert_allclose(own["bic"], bic, rtol=1e-8)
        np.testing.assert_allclose(own["fpe"], [((n + m) / (n - m)) ** 2 * np.exp(level) for _, level, n, m in fits], rtol=1e-6)
        assert own["best_bic"].tolist() == [i == int(np.argmin(bic)) for i in range(10)]
    short = inputs.filter(F.col("date").isNull())
    assert V.lag_order(short, cols, 10, ["fleet"]).count() == 0


def test_activity_of_discovered_vessels_equals_that_of_their_ids(spark, small, odd):
    columns = ["date", "avg_speed", "slow_count", "fast_count"]
    for folder in (small, odd):
        reports = log_jobs.raw_reports(spark, folder, ["sog"])
        speeds = FL.daily_vessel_speed(FL.restrict_to_fleet(reports, fleet_jobs.fleet_discovery(spark, folder)))
        assert_same(spark_rows(fleet_jobs.discovered_fleet_activity(spark, folder)), spark_rows(FL.daily_activity(speeds, 1.0)), columns)
