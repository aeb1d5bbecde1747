"""Jobs over the daily series: activity exports and market prices.

Activity series come from earlier export runs (``fleet_activity``); price
series from a quote feed (``price_quotes``).  Both are cleaned into one row
per key and day before any analysis, and every analysis is keyed by fleet or
market so that all series are processed in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrace.operators import correlation as C
from seatrace.operators import series as S
from seatrace.operators import var as V
from seatrace.operators.frames import chart_series
from seatrace.plans.fleet_jobs import multi_fleet_daily_activity
from seatrace.session import stored
from seatrace.sources.files import write_csv
from seatrace.sources.tables import read_fleet_activity, read_price_quotes

METRICS = ["avg_speed", "slow_count", "fast_count"]


def activity_series_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per fleet-day; the latest run wins, conflicts are dropped."""
    return S.clean_activity(read_fleet_activity(spark, tables_dir))


def activity_conflicts_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-days left out of the clean series because the latest run disagrees."""
    return S.activity_conflict_keys(read_fleet_activity(spark, tables_dir))


def price_series_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per market-day; repeats once, restated quotes left out."""
    return S.clean_prices(read_price_quotes(spark, tables_dir))


def restated_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-days left out of the clean series because the quote was restated."""
    return S.restated_quotes(read_price_quotes(spark, tables_dir))


def activity_run_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-days reported by several runs, and whether the runs disagree."""
    return S.run_conflicts(read_fleet_activity(spark, tables_dir))


def dashboard_activity_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fleet's clean series with its 0-based date position and ISO date text."""
    act = S.with_position(activity_series_clean(spark, tables_dir), ["fleet"])
    return act.select("fleet", "p", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                      *METRICS)


def run_dashboard_activity_export(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write one header CSV per fleet, rows in date order, no row-number column."""
    export = dashboard_activity_export(spark, tables_dir)
    write_csv(export.select("fleet", "date_text", *METRICS), out_path,
              partition_by=["fleet"], sort_within=["date_text"])


def chart_traces(spark: SparkSession, tables_dir: str, start: str = "2021-06-01",
                 end: str = "2022-05-31") -> DataFrame:
    """Long-format chart traces of fleet metrics and market prices in a date range."""
    act = chart_series(activity_series_clean(spark, tables_dir), "fleet", METRICS, start, end)
    px = chart_series(price_series_clean(spark, tables_dir), "market", ["adjusted_price"],
                      start, end)
    return act.unionByName(px)


def activity_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing days in every fleet's series."""
    return S.gaps(activity_series_clean(spark, tables_dir), ["fleet"])


def rolling_variance(spark: SparkSession, tables_dir: str, size: int = 80) -> DataFrame:
    """Trailing ``size``-row sample variance of each fleet's moving count."""
    act = activity_series_clean(spark, tables_dir).select("fleet", "date", "fast_count")
    return S.rolling_variance(act, "fast_count", size, ["fleet"], out=f"var{size}")


def activity_with_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean activity with ``ret``, the percent return of its market that day."""
    act = activity_series_clean(spark, tables_dir)
    px = S.percent_returns(price_series_clean(spark, tables_dir)).select("market", "date", "ret")
    return S.align_series(act, px, on=["market", "date"])


def price_activity_correlogram(spark: SparkSession, tables_dir: str,
                               max_lead: int = 30) -> DataFrame:
    """Per fleet: correlation of today's return with each metric 1..30 rows later."""
    return C.cross_correlogram(activity_with_returns(spark, tables_dir), "ret", METRICS,
                               max_lead, ["fleet"]).select(
        "fleet", "metric", F.col("lead").cast("int").alias("lead"), "r", "n")


def activity_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet: pairwise correlations of percent returns and the three metrics."""
    return C.correlation_matrix(activity_with_returns(spark, tables_dir),
                                ["ret", *METRICS], ["fleet"])


def fleet_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: correlation of the moving counts of each pair of its fleets.

    Pairs come from the fleets tied to each market; the statistics join the
    fleets' rows on ``(market, date)``, which spreads a busy market over its
    dates.  Pairs that never share a date are listed with ``n = 0``.
    """
    act = activity_series_clean(spark, tables_dir)
    ties = act.select("market", "fleet").distinct()
    pairs = (ties.alias("a").join(ties.alias("b"), "market")
             .filter(F.col("a.fleet") < F.col("b.fleet"))
             .select("market", F.col("a.fleet").alias("fleet_a"),
                     F.col("b.fleet").alias("fleet_b")))
    rows = act.filter(F.col("fast_count").isNotNull()).select("market", "date", "fleet",
                                                               "fast_count")
    both = (rows.alias("a").join(rows.alias("b"), ["market", "date"])
            .filter(F.col("a.fleet") < F.col("b.fleet"))
            .select("market", F.col("a.fleet").alias("fleet_a"), F.col("b.fleet").alias("fleet_b"),
                    F.col("a.fast_count").cast("double").alias("xa"),
                    F.col("b.fast_count").cast("double").alias("xb")))
    stats = both.groupBy("market", "fleet_a", "fleet_b").agg(
        C.pearson("xb", "xa").alias("r"), F.count(F.lit(1)).alias("n"))
    out = pairs.join(stats, ["market", "fleet_a", "fleet_b"], "left")
    return out.select("market", "fleet_a", "fleet_b", "r",
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def price_autocorrelation(spark: SparkSession, tables_dir: str, nlags: int = 40) -> DataFrame:
    """ACF of each market's price level, lags 0..40."""
    return C.autocorrelation(price_series_clean(spark, tables_dir), "adjusted_price", nlags,
                             ["market"])


def price_partial_autocorrelation(spark: SparkSession, tables_dir: str,
                                  nlags: int = 40) -> DataFrame:
    """PACF of each market's price level, lags 1..40."""
    return C.partial_autocorrelation(price_series_clean(spark, tables_dir), "adjusted_price",
                                     nlags, ["market"])


def activity_autocorrelation(spark: SparkSession, tables_dir: str, nlags: int = 40) -> DataFrame:
    """ACF and PACF of each fleet's moving count; PACF is 1 at lag 0."""
    return C.correlograms(activity_series_clean(spark, tables_dir), "fast_count", nlags, ["fleet"])


def var_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fleet's activity dates with its market's price, complete rows only."""
    act = activity_series_clean(spark, tables_dir).select("fleet", "date", "market", "fast_count")
    px = price_series_clean(spark, tables_dir)
    out = act.join(px, ["market", "date"], "inner")
    out = S.drop_incomplete(out, ["adjusted_price", "returns", "fast_count"])
    return out.select("fleet", "date", "market", "adjusted_price", "returns", "fast_count")


def var_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VAR(1) of price level and moving count per fleet."""
    return V.fit_var(var_inputs(spark, tables_dir), ["adjusted_price", "fast_count"], ["fleet"])


def var_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit statistics of each fleet's VAR(1)."""
    return V.var_diagnostics(var_inputs(spark, tables_dir), ["adjusted_price", "fast_count"],
                             ["fleet"])


def var_lag_order(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """How many past rows each fleet's autoregression needs, by the usual criteria."""
    return V.lag_order(var_inputs(spark, tables_dir), ["adjusted_price", "fast_count"], most, ["fleet"])


def var_outlook(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Price and moving count of each fleet for the rows after its data end."""
    out = V.var_outlook(var_inputs(spark, tables_dir), ["adjusted_price", "fast_count"], steps, ["fleet"])
    return out.withColumnsRenamed({"adjusted_price": "price", "adjusted_price_se": "price_se"})


def activity_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the previous price helps to predict each fleet's moving count."""
    return V.backtest(var_inputs(spark, tables_dir), "fast_count", "adjusted_price", ["fleet"])


def log_price_correlogram(spark: SparkSession, tables_dir: str, max_lead: int = 30) -> DataFrame:
    """Correlation of every market's returns with each fleet list's later activity in the log."""
    activity = (multi_fleet_daily_activity(spark, tables_dir).filter("slow_count > 0 and fast_count > 0"))
    # Lists and markets are paired on purpose: each pair is a part of the result.
    activity = stored(activity.withColumn("_all", F.lit(1)))
    prices = price_series_clean(spark, tables_dir).select("market", "date", (F.col("returns") * 100).alias("ret"))
    markets = prices.select("market", F.lit(1).alias("_all")).distinct()
    paired = activity.join(markets, "_all").join(prices, ["market", "date"], "left")
    return C.cross_correlogram(paired, "ret", METRICS, max_lead, ["list_name", "market"]).select(
        "list_name", "market", "metric", F.col("lead").cast("int").alias("lead"), "r", "n")


def run_log_price_correlogram(spark: SparkSession, tables_dir: str, activity_path: str) -> DataFrame:
    """Write each list's daily activity as CSV with a header; return the correlogram."""
    write_csv(multi_fleet_daily_activity(spark, tables_dir).filter("slow_count > 0 and fast_count > 0"),
              activity_path, partition_by=["list_name"], sort_within=["date"])
    return log_price_correlogram(spark, tables_dir)
