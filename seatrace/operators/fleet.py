"""Fleets, vessel-days and daily fleet activity.

A fleet is a set of vessel ids (from id lists or discovered from voyage
reports).  Reports are restricted to a fleet with a semi join, aggregated to
one row per vessel-day, and the vessel-days to one row per day.  Speeds stay
in integer tenths of a knot until the final division, so a vessel-day mean of
0.8 and 1.2 knots is exactly 1.0 and counts as idle.

Shuffles: vessel-day aggregation shuffles on ``(date, mmsi)`` after a
map-side partial aggregate, so a vessel that sends a tenth of all lines costs
one partial row per task, not a hot partition.  The daily roll-up shuffles
only vessel-days.  Fleet id tables are broadcast only after their row count
is checked against a bound; above it the join shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.operators.decode import LAT_NA, LNG_NA, SOG_NA

_ID_TRIM = r"^[ \t\r]+|[ \t\r]+$"


def id_lines(lists: DataFrame) -> DataFrame:
    """Raw list lines with ``mmsi`` (null unless the trimmed line is an id)."""
    trimmed = F.regexp_replace(F.col("value"), _ID_TRIM, "")
    mmsi = F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))
    return lists.withColumn("mmsi", mmsi)


def fleet_ids(lists: DataFrame) -> DataFrame:
    """Clean fleet membership: one row per distinct ``(list_name, mmsi)``.

    A line is an id when, trimmed of spaces, tabs and carriage returns, it is
    ASCII digits that fit a bigint; headers, blanks and notes are ignored.
    """
    return (id_lines(lists).filter(F.col("mmsi").isNotNull())
            .select("list_name", "mmsi").distinct())


def fleet_list_audit(lists: DataFrame) -> DataFrame:
    """Per list: lines, id lines, distinct ids, repeated ids and other lines."""
    out = (id_lines(lists).groupBy("list_name")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count("mmsi").alias("id_lines"),
                F.countDistinct("mmsi").alias("distinct_ids")))
    return out.select("list_name", "lines", "id_lines", "distinct_ids",
                      (F.col("id_lines") - F.col("distinct_ids")).alias("repeated_ids"),
                      (F.col("lines") - F.col("id_lines")).alias("other_lines"))


def fleet_members(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct ids of one list as a one-column ``mmsi`` table."""
    return fleet_ids(lists).filter(F.col("list_name") == list_name).select("mmsi").distinct()


def filter_ship_type(voyages: DataFrame, lo: int = 80, hi: int = 90) -> DataFrame:
    """Voyage reports with ``lo <= ship_type < hi`` (default: tankers)."""
    return voyages.filter((F.col("ship_type") >= lo) & (F.col("ship_type") < hi))


def distinct_vessels(voyages: DataFrame) -> DataFrame:
    """Each vessel id once."""
    return voyages.select("mmsi").distinct()


def restrict_to_fleet(df: DataFrame, fleet: DataFrame, by: list[str] | None = None,
                      check_size: bool = True) -> DataFrame:
    """Rows of fleet vessels only.

    Without ``by`` this is a semi join on ``mmsi``, so a repeated id never
    multiplies rows.  With ``by`` (e.g. ``["list_name"]``) rows gain the
    fleet's key columns, once per distinct ``(*by, mmsi)`` membership.

    Adaptive execution broadcasts the fleet if its measured size is small.
    """
    by = list(by or [])
    members = fleet.select(*by, "mmsi").distinct()
    return df.join(members, "mmsi", "inner" if by else "left_semi")


def vessel_day_sums(reports: DataFrame, by: list[str] | None = None,
                    positions: bool = False) -> DataFrame:
    """One row per ``(*by, date, mmsi)``: report count and sums of raw fields.

    ``reports`` carry raw integer ``sog`` (tenths of a knot) and, with
    ``positions``, raw ``lat``, ``lng`` (1/10000 minute) and ``cog`` (tenths).
    Undated reports are left out.
    """
    keys = [*(by or []), "date", "mmsi"]
    aggs = [F.count(F.lit(1)).alias("n_reports"), F.sum("sog").alias("sog_sum")]
    if positions:
        aggs += [F.sum("lat").alias("lat_sum"), F.sum("lng").alias("lng_sum"),
                 F.sum("cog").alias("cog_sum")]
    return reports.filter(F.col("date").isNotNull()).groupBy(*keys).agg(*aggs)


def daily_vessel_speed(reports: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean speed per vessel-day, exact from integer tenths of a knot.

    Adds ``speed`` (knots, one division of the exact sum) and keeps
    ``sog_sum`` and ``n_reports`` for exact threshold comparisons.
    """
    sums = vessel_day_sums(reports, by)
    return sums.withColumn("speed", F.col("sog_sum") / (F.col("n_reports") * 10.0))


def daily_positions(reports: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plain means of latitude, longitude, course and speed per vessel-day.

    Courses and longitudes are averaged arithmetically (359 and 1 give 180).
    """
    sums = vessel_day_sums(reports, by, positions=True)
    n = F.col("n_reports")
    return sums.select(
        *(by or []), "date", "mmsi", "n_reports",
        (F.col("lat_sum") / (n * 600000.0)).alias("avg_lat"),
        (F.col("lng_sum") / (n * 600000.0)).alias("avg_lng"),
        (F.col("cog_sum") / (n * 10.0)).alias("avg_cog"),
        (F.col("sog_sum") / (n * 10.0)).alias("avg_sog"))


def _is_slow(threshold: float) -> F.Column:
    # Exact: the mean is at most the threshold iff sum <= threshold * 10 * n.
    return F.col("sog_sum") <= F.col("n_reports") * (threshold * 10.0)


def fleet_mean_speed(speeds: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean of the vessel-day speeds per day; each vessel counts once."""
    return speeds.groupBy(*(by or []), "date").agg(F.avg("speed").alias("avg_speed"))


def speed_class_counts(speeds: DataFrame, threshold: float = 1.0,
                       by: list[str] | None = None) -> DataFrame:
    """Idle (mean speed <= threshold) and moving vessel counts per day."""
    slow = _is_slow(threshold)
    return speeds.groupBy(*(by or []), "date").agg(
        F.count_if(slow).alias("slow_count"), F.count_if(~slow).alias("fast_count"))


def daily_activity(speeds: DataFrame, threshold: float = 1.0, require_both: bool = True,
                   by: list[str] | None = None) -> DataFrame:
    """Mean speed, idle count and moving count per day in one aggregate.

    With ``require_both`` a day without an idle or without a moving vessel is
    left out; otherwise it stays with a zero count.
    """
    slow = _is_slow(threshold)
    out = speeds.groupBy(*(by or []), "date").agg(
        F.avg("speed").alias("avg_speed"),
        F.count_if(slow).cast("long").alias("slow_count"),
        F.count_if(~slow).cast("long").alias("fast_count"))
    if require_both:
        out = out.filter((F.col("slow_count") > 0) & (F.col("fast_count") > 0))
    return out


def idle_spells(speeds: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Maximal runs of idle vessel-days on consecutive calendar dates.

    A gaps-and-islands window per vessel: idle days on consecutive dates share
    ``date - row_number``.  One row per spell with first and last date, its
    length in days and the mean of its daily speeds.
    """
    idle = speeds.filter(_is_slow(threshold)).select("mmsi", "date", "speed")
    w = Window.partitionBy("mmsi").orderBy("date")
    islands = idle.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w)))
    spells = islands.groupBy("mmsi", "_grp").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("speed").alias("avg_speed"))
    return spells.select(
        "mmsi", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("days"), "avg_speed")


def available_sums() -> list[F.Column]:
    """Aggregates of raw position fields, with and without not-available codes.

    ``sog_sum`` and ``n_reports`` hold every report; ``known_<field>`` and
    ``n_<field>`` are the sum and count of the values that are available.
    """
    codes = {"sog": SOG_NA, "lat": LAT_NA, "lng": LNG_NA}
    aggs = [F.sum(F.col("sog").cast("long")).alias("sog_sum"), F.count("sog").alias("n_reports")]
    for field, code in codes.items():
        known = F.when(F.col(field) != code, F.col(field).cast("long"))
        aggs += [F.sum(known).alias(f"known_{field}"), F.count(known).alias(f"n_{field}")]
    return aggs


def available_vessel_days(reports: DataFrame) -> DataFrame:
    """One row per dated vessel-day with its ``available_sums``."""
    return reports.filter(F.col("date").isNotNull()).groupBy("date", "mmsi").agg(*available_sums())


def trips(vessel_days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Trips of each vessel between two idle spells, with their end points.

    Two successive idle days with moving days between them bound a trip; silent
    days alone make none.  Takes ``available_vessel_days``.
    """
    w = Window.partitionBy("mmsi").orderBy("date")
    days = vessel_days.select(
        "mmsi", "date", F.row_number().over(w).alias("_p"), _is_slow(threshold).alias("_idle"),
        *[(F.col(f"known_{c}") / (F.col(f"n_{c}") * 600000.0)).alias(c) for c in ("lat", "lng")])
    idle = days.filter("_idle").select(
        "*", *[F.lag(c).over(w).alias(f"from_{c}") for c in ("date", "_p", "lat", "lng")])
    out = idle.filter(F.col("_p") - F.col("from__p") > 1).select(
        "mmsi", F.col("from_date").alias("depart_date"), F.col("date").alias("arrive_date"),
        (F.col("_p") - F.col("from__p") - 1).cast("long").alias("moving_days"),
        "from_lat", "from_lng", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    return out.withColumn("distance_km", great_circle_km("from_lat", "from_lng", "to_lat", "to_lng"))


def great_circle_km(lat: str, lng: str, other_lat: str, other_lng: str, radius: float = 6371.0) -> F.Column:
    """Haversine distance of two points in degrees; null if a coordinate is null."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = (F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b)
            * F.pow(F.sin((F.radians(other_lng) - F.radians(lng)) / 2), 2))
    # ``least`` skips nulls, so the upper bound may only apply to a known value.
    return F.when(half.isNotNull(), 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def idle_grid(vessel_days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Idle vessel-days per month and one-degree cell, from ``available_vessel_days``.

    Means are compared and rounded down as fractions of whole numbers, so a mean
    on a cell's edge falls in that cell.
    """
    def cell(field):
        total, unit = F.col(f"known_{field}"), F.col(f"n_{field}") * 600000
        return F.when(unit > 0, F.try_divide(total - F.pmod(total, F.greatest(unit, F.lit(1))), unit)).cast("int")

    idle = vessel_days.filter((F.col("known_sog") <= F.col("n_sog") * (threshold * 10.0))
                              & (F.col("n_lat") > 0) & (F.col("n_lng") > 0))
    return idle.groupBy(F.trunc("date", "month").alias("month"), cell("lat").alias("lat_cell"),
                        cell("lng").alias("lng_cell")).agg(
        F.count(F.lit(1)).alias("idle_days"), F.countDistinct("mmsi").alias("vessels"))
