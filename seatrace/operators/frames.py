"""Dashboard shaping: daily map frames, playback sampling and chart traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_frames(vessel_days: DataFrame) -> DataFrame:
    """One frame per day: ``ships`` (``{mmsi, lat, lng}`` sorted by id) and ``n_ships``.

    A frame holds one entry per vessel of that day, so its size is bounded by
    the fleet, not by the number of reports.
    """
    frames = vessel_days.groupBy("date").agg(F.sort_array(F.collect_list(
        F.struct(F.col("mmsi"), F.col("avg_lat").alias("lat"), F.col("avg_lng").alias("lng"))
    )).alias("ships"))
    return frames.withColumn("n_ships", F.size("ships").cast("long"))


def sample_frames(frames: DataFrame, step: int = 7, offset: int = 1) -> DataFrame:
    """Frames whose 0-based position in date order is ``offset`` modulo ``step``.

    Only existing frames are numbered.  The numbering is a window over the
    frame dates, one row per day, so the single ordered partition holds a few
    thousand rows at most.
    """
    numbered = frames.withColumn(
        "p", (F.row_number().over(Window.orderBy("date")) - 1).cast("long"))
    return numbered.filter(F.pmod(F.col("p"), F.lit(step)) == offset)


def highlight_window(frames: DataFrame, days: int = 3) -> DataFrame:
    """Give each frame the span from its own date to ``days`` days later."""
    return frames.withColumns({"highlight_start": F.col("date"),
                               "highlight_end": F.date_add(F.col("date"), days)})


def chart_series(df: DataFrame, series: str, metrics: list[str], start=None,
                 end=None) -> DataFrame:
    """Long ``(series, date, metric, value)`` traces with non-null values.

    With ``start``/``end`` only dates in the inclusive range are kept.
    """
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("date") <= F.lit(end).cast("date"))
    long = df.select(F.col(series).alias("series"), "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("_m"))
    return (long.select("series", "date", "_m.metric", "_m.value")
            .filter(F.col("value").isNotNull()))
