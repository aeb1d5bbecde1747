"""Jobs over the raw AIS log: decode stages, audits and per-day log statistics.

Each job takes a Spark session and a tables folder and returns a lazy
DataFrame.  Jobs with an output step also have a ``write_*``/``run_*`` helper
that performs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrace.operators import decode as D
from seatrace.sources.tables import read_log


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir)


def line_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with the date of its ``/yyyy/MM/dd/`` folder (or null)."""
    return D.dated_lines(_log(spark, tables_dir)).select("path", "line_no", "value", "line_date")


def sentence_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's NMEA sentence, or the first check it fails."""
    validated = D.validate_sentences(_log(spark, tables_dir))
    return validated.select("path", "line_no", "sentence", "reject_reason")


def fragment_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fragment fields of every line that has a valid sentence."""
    frags = D.extract_fragments(D.validate_sentences(_log(spark, tables_dir)))
    return frags.select("path", "line_no", *D.FRAGMENT_COLUMNS, "reject_reason")


def message_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled messages and ``incomplete`` runs, one row each."""
    msgs = D.messages(_log(spark, tables_dir))
    return msgs.select("path", "line_no", "n_parts", "payload", "channel", "pad_bits",
                       "reject_reason")


def message_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, repeat, vessel id and bit length of every assembled message."""
    heads = D.decode_headers(D.messages(_log(spark, tables_dir)))
    return heads.select("path", "line_no", "msg_type", "repeat", "mmsi", "bit_length",
                        "reject_reason")


POSITION_DECODING_COLUMNS = [
    "path", "line_no", "msg_type", "mmsi", "nav_status", "rot", "sog", "pos_acc", "lng",
    "lat", "cog", "true_heading", "utc_sec", "regional", "raim", "sync_state",
    "slot_timeout", "sub_message", "reject_reason"]


def position_decoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields of every 168-bit type 1-3 message, or why it is rejected."""
    heads = D.decode_headers(D.messages(_log(spark, tables_dir)))
    return D.decode_positions(heads).select(*POSITION_DECODING_COLUMNS)


VOYAGE_DECODING_COLUMNS = [
    "path", "line_no", "mmsi", "version", "imo", "callsign", "name", "ship_type", "dim_bow",
    "dim_stern", "dim_port", "dim_starboard", "pos_type", "eta", "draught", "dest", "dte",
    "reject_reason"]


def voyage_decoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity, type, size and destination of every 424-bit type 5 message."""
    heads = D.decode_headers(D.messages(_log(spark, tables_dir)))
    return D.decode_voyages(heads).select(*VOYAGE_DECODING_COLUMNS)


def reports_of(log: DataFrame, mask_unavailable: bool = False) -> DataFrame:
    """The dated, scaled position reports of some log lines."""
    heads = D.decode_headers(D.messages(log), null_rejected=False)
    return D.position_reports(D.decode_positions(heads, null_rejected=False), mask_unavailable)


def position_reports(spark: SparkSession, tables_dir: str,
                     mask_unavailable: bool = False) -> DataFrame:
    """The dated, scaled position report table (see ``decode.position_reports``)."""
    return reports_of(_log(spark, tables_dir), mask_unavailable)


def raw_reports(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """Accepted position reports with raw integer ``fields`` and ``date``."""
    positions = D.decoded_positions(_log(spark, tables_dir), fields=fields)
    return positions.withColumnRenamed("line_date", "date")


def vessel_day_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed over ground of every vessel on every day, exact in tenths."""
    from seatrace.operators.fleet import daily_vessel_speed
    speeds = daily_vessel_speed(raw_reports(spark, tables_dir, ["sog"]))
    return speeds.select("date", "mmsi", "n_reports", F.col("speed").alias("avg_sog"))


def daily_distinct_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vessels and report count per day."""
    reports = raw_reports(spark, tables_dir, ["sog"]).filter(F.col("date").isNotNull())
    return reports.groupBy("date").agg(F.countDistinct("mmsi").alias("vessels"),
                                       F.count(F.lit(1)).alias("reports"))


def approx_daily_distinct_vessels(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vessels per day (fixed memory per day)."""
    reports = raw_reports(spark, tables_dir, ["sog"]).filter(F.col("date").isNotNull())
    return reports.groupBy("date").agg(
        F.approx_count_distinct("mmsi", rsd).cast("long").alias("approx_vessels"))


def top_reporting_vessels(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vessels with most position reports (ties: smaller id first).

    The per-vessel counts are partially aggregated before the shuffle; the
    top ``k`` is a bounded take-ordered, and the share divides by the total
    of the counts as a scalar subquery.
    """
    reports = raw_reports(spark, tables_dir, ["sog"])
    counts = reports.groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports"))
    # Summing the per-vessel counts reuses their shuffle instead of decoding again.
    total = counts.agg(F.sum("reports")).scalar()
    top = counts.orderBy(F.desc("reports"), F.asc("mmsi")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("reports"), F.asc("mmsi")))
        .cast("int").alias("rank"),
        "mmsi", "reports", (F.col("reports") / total).alias("share"))


def approx_top_vessels(spark: SparkSession, tables_dir: str, k: int = 20,
                       max_items: int = 100_000) -> DataFrame:
    """Heavy hitters from a mergeable frequent-items sketch in one pass.

    ``approx_top_k`` keeps at most ``max_items`` counters per task and merges
    the sketches, so memory stays fixed however many reports there are.
    """
    reports = raw_reports(spark, tables_dir, ["sog"])
    top = reports.agg(F.expr(f"approx_top_k(mmsi, {k}, {max_items})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").cast("long").alias("mmsi"), F.col("count").cast("long").alias("est_reports"))


def unavailable_value_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, reports carrying the not-available code of each field."""
    fields = ["sog", "lat", "lng", "cog", "true_heading", "rot"]
    reports = raw_reports(spark, tables_dir, fields).filter(F.col("date").isNotNull())
    return reports.groupBy("date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("sog") == D.SOG_NA).alias("sog_na"),
        F.count_if(F.col("lat") == D.LAT_NA).alias("lat_na"),
        F.count_if(F.col("lng") == D.LNG_NA).alias("lng_na"),
        F.count_if(F.col("cog") == D.COG_NA).alias("cog_na"),
        F.count_if(F.col("true_heading") == D.HEADING_NA).alias("heading_na"),
        F.count_if(F.col("rot") == D.ROT_NA).alias("rot_na"))


def message_type_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and message type: messages and distinct vessels."""
    heads = D.decode_headers(D.messages(_log(spark, tables_dir)), null_rejected=False)
    heads = D.keep_accepted(heads)
    return heads.groupBy(F.col("line_date").alias("date"), "msg_type").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("mmsi").alias("vessels"))


def duplicate_reception_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, valid sentences heard more than once (same text, any file)."""
    validated = D.validate_sentences(D.dated_lines(_log(spark, tables_dir)))
    valid = D.keep_accepted(validated).filter(F.col("line_date").isNotNull())
    out = valid.groupBy(F.col("line_date").alias("date")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.countDistinct("sentence").alias("distinct_sentences"))
    return out.withColumn("repeated", F.col("valid_lines") - F.col("distinct_sentences"))


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, valid sentences, arrival span and late lines.

    A line is late when it arrived on or after midnight UTC ending its folder
    date; the comparison uses epoch microseconds, so it does not depend on the
    session time zone.
    """
    validated = D.validate_sentences(D.dated_lines(_log(spark, tables_dir)))
    day_end = (F.unix_date("line_date") + 1).cast("long") * 86_400_000_000
    late = F.unix_micros("arrived_at") >= day_end
    return validated.groupBy("path").agg(
        F.first("line_date").alias("line_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        F.count_if(F.col("arrived_at").isNull()).alias("no_arrival"))


def _message_reason(msg_type, payload, pad_bits):
    """Reject reason of an assembled message: bad payload or, for the decoded
    types (1-3 and 5), a length other than theirs."""
    from seatrace.functions.sixbit import PAYLOAD_PATTERN
    # Without a pad count the length is unknown, which is a wrong length too.
    bit_length = F.coalesce(6 * F.length(payload) - pad_bits, F.lit(-1))
    wrong_length = ((msg_type.isin(1, 2, 3) & (bit_length != 168))
                    | ((msg_type == 5) & (bit_length != 424)))
    return (F.when(~F.coalesce(payload.rlike(PAYLOAD_PATTERN), F.lit(False)), "bad_payload")
            .when(F.coalesce(wrong_length, F.lit(False)), "wrong_length"))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every undecodable line with its reason: ``path, line_no, value, line_date, reason``.

    Line checks give their own reason; an incomplete run gives each of its
    lines ``incomplete``; a message with a bad payload, or a type 1-3 or type 5
    message of the wrong length, gives its lines that reason.  One pass over
    all lines settles line checks and single-line messages; only the lines of
    multi-part messages (a small, pre-filtered share) are assembled.
    """
    from seatrace.functions.sixbit import char_value
    lines = D.dated_lines(_log(spark, tables_dir))
    frags = D.fragments(lines, keep_rejected=True)
    single_reason = _message_reason(char_value(F.col("payload"), 0), F.col("payload"),
                                    F.col("pad_bits"))
    reason = F.coalesce(F.col("reject_reason"),
                        F.when(F.col("total") <= 1, single_reason))
    line_level = D.filter_once(
        frags.select("path", "line_no", "value", "line_date", reason.alias("reason")),
        F.col("reason").isNotNull())
    multi = D.accepted_fragments(lines.filter(D.maybe_multipart(F.col("value"))))
    multi = multi.filter(F.col("total") > 1)
    msgs = D.assemble_messages(multi.limit(0), multi)
    per_message = msgs.select(
        "path", "line_date", "lines",
        F.coalesce(F.col("reject_reason"),
                   _message_reason(char_value(F.col("payload"), 0), F.col("payload"),
                                   F.col("pad_bits"))).alias("reason"))
    exploded = (D.filter_once(per_message, F.col("reason").isNotNull())
                .select("path", "line_date", "reason", F.inline("lines")))
    return line_level.unionByName(exploded.select("path", "line_no", "value", "line_date",
                                                  "reason"))


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines counted per day and reason."""
    return (rejected_lines(spark, tables_dir).groupBy("line_date", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def write_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write rejected lines (path, line_no, value, reason) to a quarantine table.

    The table is partitioned by reason; the per-day counts are returned,
    computed from the written table.
    """
    rejected = rejected_lines(spark, tables_dir)
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(out_path)
    stored = spark.read.parquet(out_path)
    return stored.groupBy("line_date", "reason").agg(F.count(F.lit(1)).alias("lines"))
