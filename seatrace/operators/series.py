"""Daily series: loading exports, resolving runs, shifts, windows and gaps.

A series has one row per ``(*by, date)``.  Every keyed operator partitions
its windows by the key columns (fleet, market), so the work spreads over
series; one series is one row per day and stays small.  Shifts count rows,
not days, and are always taken in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.functions.dates import text_date

ACTIVITY_MEASURES = ["avg_speed", "slow_count", "fast_count"]


def _single_version(df: DataFrame, keys: list[str], values: list[str],
                    pick: str | None = None) -> DataFrame:
    """Per key, the distinct value rows (of the greatest ``pick`` if given)."""
    aggs = [F.collect_set(F.struct(*values)).alias("_rows")]
    if pick:
        aggs.append(F.max(pick).alias("_top"))
    grouped = df.groupBy(*keys).agg(*aggs)
    if pick:
        grouped = grouped.withColumn(
            "_rows", F.filter("_rows", lambda r: r[pick] == F.col("_top")))
    return grouped


def parse_activity(raw: DataFrame) -> DataFrame:
    """Typed activity rows; rows whose date text does not parse are left out."""
    return (raw.withColumn("date", text_date(F.col("date"), "yyyy/MM/dd", "yyyy-MM-dd"))
            .filter(F.col("date").isNotNull())
            .select("run_id", "fleet", "market", "date", *ACTIVITY_MEASURES))


def activity_versions(raw: DataFrame) -> DataFrame:
    """Per ``(fleet, date)``: the distinct rows of the latest run (``_rows``)."""
    return _single_version(parse_activity(raw), ["fleet", "date"],
                           ["run_id", "market", *ACTIVITY_MEASURES], pick="run_id")


def clean_activity(raw: DataFrame) -> DataFrame:
    """One typed row per ``(fleet, date)`` from overlapping export runs.

    Only the latest run (greatest ``run_id``) of a fleet-day counts; exact
    repeats count once; a fleet-day whose latest run still disagrees with
    itself is left out (see :func:`activity_conflict_keys`).  One shuffle on
    ``(fleet, date)``.
    """
    versions = activity_versions(raw).filter(F.size("_rows") == 1)
    return versions.select("fleet", "date", F.inline("_rows")).select(
        "fleet", "date", "run_id", "market", *ACTIVITY_MEASURES)


def activity_conflict_keys(raw: DataFrame) -> DataFrame:
    """Fleet-days dropped because the latest run has differing rows."""
    versions = activity_versions(raw).filter(F.size("_rows") > 1)
    return versions.select("fleet", "date", F.size("_rows").alias("versions"))


def run_conflicts(raw: DataFrame) -> DataFrame:
    """Fleet-days reported by at least two runs and whether their rows differ.

    Two nulls are equal and a null differs from a value, which is how a set
    of structs compares.
    """
    parsed = parse_activity(raw)
    out = parsed.groupBy("fleet", "date").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set(F.struct("market", *ACTIVITY_MEASURES)).alias("_vals"))
    return (out.filter(F.col("n_runs") >= 2)
            .select("fleet", "date", "n_runs", "n_rows", (F.size("_vals") > 1).alias("differs")))


def parse_prices(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("date", text_date(F.col("date"), "yyyy-MM-dd", "yyyy/MM/dd"))
            .filter(F.col("date").isNotNull())
            .select("market", "date", "adjusted_price", "returns"))


def clean_prices(raw: DataFrame) -> DataFrame:
    """One typed row per ``(market, date)``; repeats once, restated quotes out."""
    versions = _single_version(parse_prices(raw), ["market", "date"],
                               ["adjusted_price", "returns"])
    return (versions.filter(F.size("_rows") == 1)
            .select("market", "date", F.inline("_rows")))


def restated_quotes(raw: DataFrame) -> DataFrame:
    """``(market, date)`` keys left out because the quote was restated."""
    versions = _single_version(parse_prices(raw), ["market", "date"],
                               ["adjusted_price", "returns"])
    return (versions.filter(F.size("_rows") > 1)
            .select("market", "date", F.size("_rows").alias("versions")))


def sort_by_date(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Order a table by its keys and ascending date."""
    return df.orderBy(*(by or []), "date")


def with_position(df: DataFrame, by: list[str] | None = None, name: str = "p") -> DataFrame:
    """0-based row position in date order within each key."""
    w = Window.partitionBy(*(by or [])).orderBy("date")
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def shift_series(df: DataFrame, cols: dict[str, str] | list[str], periods: int,
                 by: list[str] | None = None, suffix: str | None = None) -> DataFrame:
    """Shift columns by rows in date order: negative is a lead, positive a lag.

    ``cols`` maps output names to source columns (or lists sources, named with
    ``suffix``).
    """
    if not isinstance(cols, dict):
        cols = {f"{c}{suffix or f'_shift{periods}'}": c for c in cols}
    w = Window.partitionBy(*(by or [])).orderBy("date")
    shifted = {out: (F.lag(src, periods) if periods >= 0 else F.lead(src, -periods)).over(w)
               for out, src in cols.items()}
    return df.withColumns(shifted)


def rolling_variance(df: DataFrame, col: str, size: int = 80, by: list[str] | None = None,
                     out: str | None = None) -> DataFrame:
    """Trailing sample variance over ``size`` rows; null unless all are present."""
    w = Window.partitionBy(*(by or [])).orderBy("date").rowsBetween(1 - size, 0)
    full = F.count(col).over(w) == size
    return df.withColumn(out or f"var{size}", F.when(full, F.var_samp(col).over(w)))


def align_series(calendar: DataFrame, *others: DataFrame, by: list[str] | None = None,
                 on: list[str] | None = None) -> DataFrame:
    """Put series side by side on the dates of ``calendar``; exact match, no fill."""
    keys = on or [*(by or []), "date"]
    out = calendar
    for other in others:
        out = out.join(other, keys, "left")
    return out


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove rows with a missing value (in ``cols``, or in any column)."""
    return df.na.drop(subset=cols)


def percent_returns(prices: DataFrame, col: str = "returns", out: str = "ret") -> DataFrame:
    """Returns in percent."""
    return prices.withColumn(out, F.col(col) * 100.0)


def gaps(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Stretches of missing days between consecutive dates of each series."""
    w = Window.partitionBy(*(by or [])).orderBy("date")
    prev = df.select(*(by or []), "date").withColumn("_prev", F.lag("date").over(w))
    found = prev.filter(F.datediff("date", "_prev") > 1)
    return found.select(*(by or []), F.date_add("_prev", 1).alias("gap_start"),
                        F.date_sub("date", 1).alias("gap_end"),
                        (F.datediff("date", "_prev") - 1).cast("int").alias("missing_days"))
