"""Fleet jobs: id lists, daily activity, vessel-day positions and map frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrace.operators import decode as D
from seatrace.operators import fleet as FL
from seatrace.plans.log_jobs import _log, raw_reports
from seatrace.session import stored
from seatrace.sources.files import read_merged_csv, write_csv, write_id_list, write_json_records
from seatrace.sources.tables import read_fleet_lists
from seatrace.sources.text import read_id_list, read_raw_log

DEFAULT_FLEET = "tankers_2021"
POSITION_FIELDS = ["sog", "lat", "lng", "cog"]


def fleet_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``(list_name, mmsi)`` membership from the raw id lists."""
    return FL.fleet_ids(read_fleet_lists(spark, tables_dir))


def fleet_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list: lines, id lines, distinct and repeated ids, other lines."""
    return FL.fleet_list_audit(read_fleet_lists(spark, tables_dir))


def _members(spark, tables_dir, list_name):
    return FL.fleet_members(read_fleet_lists(spark, tables_dir), list_name)


def daily_fleet_activity(spark: SparkSession, tables_dir: str,
                         list_name: str = DEFAULT_FLEET, threshold: float = 1.0) -> DataFrame:
    """Per day: mean vessel-day speed of the fleet, idle and moving counts.

    Reports are semi-joined to the (size-checked, broadcast) fleet before the
    vessel-day aggregate; days lacking idle or moving vessels are left out.
    """
    reports = raw_reports(spark, tables_dir, ["sog"])
    fleet_reports = FL.restrict_to_fleet(reports, _members(spark, tables_dir, list_name))
    speeds = FL.daily_vessel_speed(fleet_reports)
    return FL.daily_activity(speeds, threshold).select("date", "avg_speed", "slow_count",
                                                       "fast_count")


def run_daily_fleet_activity(spark: SparkSession, tables_dir: str, out_path: str,
                             list_name: str = DEFAULT_FLEET) -> DataFrame:
    """Compute daily fleet activity and write it as CSV with a header."""
    out = daily_fleet_activity(spark, tables_dir, list_name)
    write_csv(out, out_path)
    return out


def vessel_daily_positions(spark: SparkSession, tables_dir: str,
                           list_name: str = DEFAULT_FLEET) -> DataFrame:
    """Plain means of lat, lng, cog and sog per fleet vessel-day."""
    reports = raw_reports(spark, tables_dir, POSITION_FIELDS)
    fleet_reports = FL.restrict_to_fleet(reports, _members(spark, tables_dir, list_name))
    return FL.daily_positions(fleet_reports).select("date", "mmsi", "avg_lat", "avg_lng",
                                                    "avg_cog", "avg_sog")


def vessel_daily_positions_masked(spark: SparkSession, tables_dir: str,
                                  list_name: str = DEFAULT_FLEET) -> DataFrame:
    """As ``vessel_daily_positions`` with not-available codes skipped in each mean."""
    reports = raw_reports(spark, tables_dir, POSITION_FIELDS)
    fleet_reports = FL.restrict_to_fleet(reports, _members(spark, tables_dir, list_name))
    fleet_reports = fleet_reports.filter(F.col("date").isNotNull())

    def masked_mean(col, na, div):
        return F.avg(F.when(F.col(col) != na, F.col(col))) / div

    return fleet_reports.groupBy("date", "mmsi").agg(
        masked_mean("lat", D.LAT_NA, 600000.0).alias("avg_lat"),
        masked_mean("lng", D.LNG_NA, 600000.0).alias("avg_lng"),
        masked_mean("cog", D.COG_NA, 10.0).alias("avg_cog"),
        masked_mean("sog", D.SOG_NA, 10.0).alias("avg_sog"))


def run_vessel_daily_positions(spark: SparkSession, tables_dir: str, out_path: str,
                               list_name: str = DEFAULT_FLEET) -> DataFrame:
    out = vessel_daily_positions(spark, tables_dir, list_name)
    write_csv(out, out_path)
    return out


def _vessel_day_membership(spark, tables_dir):
    """Vessel-day speeds of listed vessels, once per list they belong to."""
    members = fleet_ids(spark, tables_dir)
    reports = raw_reports(spark, tables_dir, ["sog"])
    listed = FL.restrict_to_fleet(reports, members)
    speeds = FL.daily_vessel_speed(listed)
    return speeds.join(members, "mmsi", "inner")


def multi_fleet_daily_activity(spark: SparkSession, tables_dir: str,
                               threshold: float = 1.0) -> DataFrame:
    """Daily activity of every list at once; zero counts are kept.

    Vessel-days are aggregated once for all listed vessels, then fanned out to
    their lists (a vessel in several lists counts in each).
    """
    speeds = _vessel_day_membership(spark, tables_dir)
    return FL.daily_activity(speeds, threshold, require_both=False, by=["list_name"]).select(
        "list_name", "date", "avg_speed", "slow_count", "fast_count")


def approx_fleet_speed_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of vessel-day speeds per list and day."""
    speeds = _vessel_day_membership(spark, tables_dir)
    out = speeds.groupBy("list_name", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("list_name", "date", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def fleet_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and report date: members, members heard that day, and the share.

    Every list appears on every date that has any report; the heard counts
    come from an equi-join of vessel-days with the membership.
    """
    members = fleet_ids(spark, tables_dir)
    sizes = members.groupBy("list_name").agg(F.count(F.lit(1)).alias("members"))
    reports = raw_reports(spark, tables_dir, ["sog"]).filter(F.col("date").isNotNull())
    # Dates and heard vessels both come from one vessel-day aggregate, whose
    # shuffle Spark reuses, so the log is decoded once.
    vessel_days = reports.select("date", "mmsi").distinct()
    dates = vessel_days.select("date").distinct()
    # The result has a row for each list and date, so all of them meet on one value.
    grid = (dates.withColumn("_all", F.lit(1)).join(sizes.withColumn("_all", F.lit(1)), "_all")
            .select("date", "list_name", "members"))
    heard = (vessel_days
             .join(members, "mmsi", "inner")
             .groupBy("list_name", "date").agg(F.count(F.lit(1)).alias("seen")))
    out = (grid.join(heard, ["list_name", "date"], "left")
           .withColumn("seen", F.coalesce(F.col("seen"), F.lit(0)).cast("long")))
    return out.select("list_name", "date", F.col("members").cast("long").alias("members"),
                      "seen", (F.col("seen") / F.col("members")).alias("share"))


def fleet_discovery(spark: SparkSession, tables_dir: str, lo: int = 80,
                    hi: int = 90) -> DataFrame:
    """Every vessel that announced a ship type in ``[lo, hi)`` in a voyage report."""
    voyages = D.decoded_voyages(_log(spark, tables_dir), fields=["ship_type"])
    return FL.distinct_vessels(FL.filter_ship_type(voyages, lo, hi))


def _vessel_days(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Speed sums of every vessel-day, and whether the vessel named a ship type in ``[lo, hi)``.

    The log is decoded once; the rows are stored, as the fleet and its speeds both come from them.
    """
    found = D.positions_and_voyages(log, ["sog"], ["ship_type"]).groupBy(F.col("line_date").alias("date"), "mmsi").agg(
        F.count("sog").alias("n_reports"), F.sum("sog").alias("sog_sum"),
        F.coalesce(F.max((F.col("ship_type") >= lo) & (F.col("ship_type") < hi)), F.lit(False)).alias("in_fleet"))
    return stored(found)


def _activity_of(days: DataFrame, fleet: DataFrame, threshold: float) -> DataFrame:
    days = days.filter("date is not null and n_reports > 0").withColumn(
        "speed", F.col("sog_sum") / (F.col("n_reports") * 10.0))
    return FL.daily_activity(FL.restrict_to_fleet(days, fleet), threshold).select("date", "avg_speed", "slow_count", "fast_count")


def discovered_fleet_activity(spark: SparkSession, tables_dir: str, threshold: float = 1.0,
                              lo: int = 80, hi: int = 90) -> DataFrame:
    """Daily activity of exactly the vessels found by ``fleet_discovery``."""
    days = _vessel_days(_log(spark, tables_dir), lo, hi)
    return _activity_of(days, FL.distinct_vessels(days.filter("in_fleet")), threshold)


def run_discovered_fleet_activity(spark: SparkSession, tables_dir: str, ids_path: str,
                                  out_path: str, threshold: float = 1.0) -> DataFrame:
    """Write the discovered id list, read it back as the fleet, write activity CSV."""
    days = _vessel_days(_log(spark, tables_dir), 80, 90)
    write_id_list(FL.distinct_vessels(days.filter("in_fleet")), ids_path)
    fleet = FL.fleet_ids(read_id_list(spark, ids_path + "/part-*", "discovered"))
    out = _activity_of(days, fleet, threshold)
    write_csv(out, out_path)
    return out


def run_log_tree_activity(spark: SparkSession, root: str, fleet: DataFrame, out_path: str,
                          pattern: str | None = None, threshold: float = 1.0) -> DataFrame:
    """Daily activity of ``fleet`` from a tree of raw text logs, written as CSV with a header.

    ``root`` holds files in ``yyyy/MM/dd`` folders, at any depth; a line ends at a line
    feed, a carriage return or both.  Returns the rows as they were written.
    """
    log = read_raw_log(spark, root, pattern, line_sep=None)
    reports = D.decoded_positions(log, fields=["sog"]).withColumnRenamed("line_date", "date")
    speeds = FL.daily_vessel_speed(FL.restrict_to_fleet(reports, fleet))
    write_csv(FL.daily_activity(speeds, threshold).select("date", "avg_speed", "slow_count", "fast_count"), out_path)
    schema = "date date, avg_speed double, slow_count bigint, fast_count bigint"
    return spark.read.schema(schema).option("header", True).csv(out_path)


def ship_type_daily_activity(spark: SparkSession, tables_dir: str,
                             threshold: float = 1.0) -> DataFrame:
    """Idle and moving vessels per ship-type decade and day.

    Each vessel is typed by its latest voyage report; vessels without one are
    left out.  The log is decoded once: one sum holds a row per vessel-day, and one
    per vessel, file and ship type that voyage reports name.
    """
    reports = D.positions_and_voyages(_log(spark, tables_dir), ["sog"], ["ship_type"]).filter("line_date is not null")
    named = F.col("ship_type").isNotNull()
    sums = reports.groupBy(F.col("line_date").alias("date"), "mmsi", "ship_type", F.when(named, F.col("path")).alias("path")).agg(
        F.count("sog").alias("n_reports"), F.sum("sog").alias("sog_sum"), F.max("line_no").alias("line_no"))
    latest = F.max_by("ship_type", F.when(named, F.struct("date", "path", "line_no"))).over(Window.partitionBy("mmsi"))
    typed = sums.withColumn("type_group", (F.floor(latest / 10) * 10).cast("int")).filter("n_reports > 0 and type_group is not null")
    slow = F.col("sog_sum") <= F.col("n_reports") * (threshold * 10.0)
    return typed.groupBy("type_group", "date").agg(
        F.count(F.lit(1)).alias("n_vessels"),
        F.count_if(slow).alias("slow_count"), F.count_if(~slow).alias("fast_count"))


def idle_spells(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_FLEET,
                threshold: float = 1.0) -> DataFrame:
    """Runs of consecutive idle days of each fleet vessel."""
    reports = raw_reports(spark, tables_dir, ["sog"])
    fleet_reports = FL.restrict_to_fleet(reports, _members(spark, tables_dir, list_name))
    return FL.idle_spells(FL.daily_vessel_speed(fleet_reports), threshold)


def _available_fleet_days(spark, tables_dir, list_name):
    reports = raw_reports(spark, tables_dir, ["sog", "lat", "lng"])
    return FL.available_vessel_days(FL.restrict_to_fleet(reports, _members(spark, tables_dir, list_name)))


def tanker_trips(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_FLEET,
                 threshold: float = 1.0) -> DataFrame:
    """Trips of each fleet vessel between two idle spells, with end points and distance."""
    return FL.trips(_available_fleet_days(spark, tables_dir, list_name), threshold)


def idle_tanker_map(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_FLEET,
                    threshold: float = 1.0) -> DataFrame:
    """Where the fleet lies idle: vessel-days per month and one-degree cell."""
    return FL.idle_grid(_available_fleet_days(spark, tables_dir, list_name), threshold)


def map_frames_export(spark: SparkSession, tables_dir: str,
                      list_name: str = DEFAULT_FLEET) -> DataFrame:
    """One map frame per day: the fleet's vessel positions sorted by id."""
    from seatrace.operators.frames import daily_frames
    return daily_frames(vessel_daily_positions(spark, tables_dir, list_name))


VESSEL_DAY_SCHEMA = ("date date, mmsi bigint, avg_lat double, avg_lng double, "
                     "avg_cog double, avg_sog double")


def run_map_frames_export(spark: SparkSession, tables_dir: str, vessel_days_csv: str,
                          out_path: str) -> DataFrame:
    """Reload a vessel-day CSV export (repeated headers skipped), write JSON frames."""
    from pyspark.sql.types import _parse_datatype_string
    from seatrace.operators.frames import daily_frames
    schema = _parse_datatype_string(VESSEL_DAY_SCHEMA)
    frames = daily_frames(read_merged_csv(spark, vessel_days_csv, schema))
    write_json_records(frames, out_path)
    return frames


def sampled_map_frames(spark: SparkSession, tables_dir: str, step: int = 7, offset: int = 1,
                       days: int = 3) -> DataFrame:
    """Every ``step``-th map frame (positions ``offset``, ``offset + step``, ...)."""
    from seatrace.operators.frames import highlight_window, sample_frames
    frames = map_frames_export(spark, tables_dir).select("date", "n_ships")
    return highlight_window(sample_frames(frames, step, offset), days).select(
        "date", "p", "n_ships", "highlight_start", "highlight_end")


def voyage_destination_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and announced destination: tankers naming it and their reports."""
    voyages = D.decoded_voyages(_log(spark, tables_dir), fields=["ship_type", "dest"])
    tankers = FL.filter_ship_type(voyages).filter(F.col("line_date").isNotNull())
    return tankers.groupBy(F.col("line_date").alias("date"), "dest").agg(
        F.countDistinct("mmsi").alias("tankers"), F.count(F.lit(1)).alias("reports"))

