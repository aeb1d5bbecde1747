"""CSV and JSON sources and sinks for series exports and id lists.

Exports are written as part files by the executors (no single-file funnel
through the driver) into a new folder: an export never replaces an existing
path.  Readers bind columns by name and cast them to declared types, so
column order in a file never matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_id_list(fleet: DataFrame, path: str, col: str = "mmsi") -> None:
    """Write ids as text, one per line."""
    fleet.select(F.col(col).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> None:
    """Write a table as CSV part files with a header line.

    With ``partition_by`` each key gets its own folder, with one file per key
    (these exports are per-series tables); ``sort_within`` orders the rows
    inside every file (e.g. by date) without a global sort.
    """
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*((partition_by or []) + sort_within))
    writer = out.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON Lines part files)."""
    df.write.mode("errorifexists").json(path)


def _by_name(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with header lines, as text columns bound by name.

    Files may order their columns differently: those with the same header are read
    together.  Columns that a file lacks are null in its rows.
    """
    lines = spark.read.text(path).filter("value != ''").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"))
    headers = (lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "seq").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    if len(headers) <= 1:
        return spark.read.option("header", True).csv(path)
    reader = spark.read.option("header", True)
    if not set(path) & set("*?[{"):
        reader = reader.option("basePath", path)  # keeps columns that folder names hold
    tables = [reader.csv(row.files) for row in sorted(headers)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_series_csv(spark: SparkSession, path: str, schema: StructType,
                    date_col: str = "date") -> DataFrame:
    """Load a dated CSV export with a header, binding columns by name.

    Every column is read as text, then cast by name to ``schema``; cells that
    do not parse become null.  The date column accepts ``yyyy/MM/dd`` and ISO.
    """
    from seatrace.functions.dates import text_date
    raw = _by_name(spark, path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name == date_col:
            cols.append(text_date(c, "yyyy/MM/dd", "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_merged_csv(spark: SparkSession, path: str, schema: StructType,
                    header_col: str = "date") -> DataFrame:
    """Load concatenated CSV part files whose header line repeats inside.

    The first header names the columns; any later line equal to the header is
    dropped, and the remaining cells are cast by name to ``schema``.
    """
    from seatrace.functions.dates import text_date
    raw = _by_name(spark, path)
    raw = raw.filter(F.col(f"`{header_col}`") != header_col)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name == header_col and field.dataType.typeName() == "date":
            cols.append(text_date(c, "yyyy-MM-dd", "yyyy/MM/dd").alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
