"""Volatility-model jobs: inputs, ARX-EGARCH fits, residual paths, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrace.operators import egarch as E
from seatrace.plans.series_jobs import activity_series_clean, price_series_clean
from seatrace.session import stored
from seatrace.sources.files import write_csv
from seatrace.sources.tables import read_table


def egarch_model_inputs(spark: SparkSession, tables_dir: str, activity_lead: int = 1,
                        price_lead: int = 10) -> DataFrame:
    """Each fleet's shifted, aligned and complete table for the volatility model."""
    return E.model_inputs(activity_series_clean(spark, tables_dir),
                          price_series_clean(spark, tables_dir), activity_lead, price_lead,
                          by=["fleet"])


def egarch_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARX(1)-EGARCH(1,1,1) maximum-likelihood fit of each fleet's moving count."""
    inputs = egarch_model_inputs(spark, tables_dir)
    return E.fit_arx_egarch(inputs, by=["fleet"]).select("fleet", *E.FIT_COLUMNS)


def _fitted(spark: SparkSession, tables_dir: str):
    inputs = egarch_model_inputs(spark, tables_dir)
    # The fit is the expensive step; checkpoint its small result so the
    # scoring that joins it back does not refit.
    params = stored(E.fit_arx_egarch(inputs, by=["fleet"]))
    return inputs, params


def egarch_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet and date: fitted residual and conditional volatility."""
    inputs, params = _fitted(spark, tables_dir)
    return E.residual_paths(inputs, params, by=["fleet"])


def egarch_forecast_job(spark: SparkSession, tables_dir: str, causal: bool = False,
                        textbook: bool = False) -> DataFrame:
    """The whole forecast script per fleet: inputs, fit, in-sample forecasts."""
    inputs, params = _fitted(spark, tables_dir)
    return E.score_forecasts(inputs, params, causal=causal, textbook=textbook, by=["fleet"])


def idle_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table of the idle count, in which both counts change places."""
    activity = activity_series_clean(spark, tables_dir).select(
        "fleet", "market", "date", "avg_speed", F.col("slow_count").alias("fast_count"),
        F.col("fast_count").alias("slow_count"))
    return E.model_inputs(activity, price_series_clean(spark, tables_dir), 1, 10, by=["fleet"])


def saved_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of both counts by each fleet's latest complete saved model."""
    saved = (read_table(spark, tables_dir, "volatility_models")
             .filter(F.col("target").isin("fast_count", "slow_count")).na.drop(subset=E.PARAMS))
    latest = (saved.groupBy("fleet", "target").agg(F.max_by(F.struct("saved_at", *E.PARAMS), "saved_at").alias("m"))
              .select("fleet", "target", "m.*"))
    inputs = (egarch_model_inputs(spark, tables_dir).withColumn("target", F.lit("fast_count"))
              .unionByName(idle_model_inputs(spark, tables_dir).withColumn("target", F.lit("slow_count"))))
    keys = ["fleet", "target"]
    scored = E.score_forecasts(inputs, latest.drop("saved_at"), by=keys)
    return (scored.join(latest.select(*keys, "saved_at"), keys)
            .select(*keys, "date", "saved_at", "forecast", "volatility"))


def idle_count_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast job for the idle count: both counts change places in the model."""
    inputs = idle_model_inputs(spark, tables_dir)
    params = stored(E.fit_arx_egarch(inputs, by=["fleet"]))
    return E.score_forecasts(inputs, params, by=["fleet"])


def run_idle_count_forecast(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the idle count's ``(fleet, date, forecast, volatility)`` table as CSV."""
    out = idle_count_forecast_job(spark, tables_dir)
    write_csv(out, out_path, partition_by=["fleet"], sort_within=["date"])
    return out


def run_egarch_forecast(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the final ``(fleet, date, forecast, volatility)`` table as CSV."""
    out = egarch_forecast_job(spark, tables_dir)
    write_csv(out, out_path, partition_by=["fleet"], sort_within=["date"])
    return out
