"""Plain-text sources: the raw log folder tree and one-id-per-line lists.

Spark's text source gives no line numbers.  Within one input split the rows
come in file order, so the scan tags every row with the split's start offset and
``monotonically_increasing_id()``.  A first pass counts the lines of every split;
adding up the counts of a file gives the number at which each of its splits
begins.  Only these counts are shuffled, never the lines, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrace.session import stored

#: Most splits whose first line numbers are sent to all tasks; beyond, they are joined by shuffle.
SPLITS_IN_MEMORY = 200_000


def read_raw_log(spark: SparkSession, root: str, pattern: str | None = "*/*/*/*",
                 line_sep: str | None = "\n") -> DataFrame:
    """Read a ``yyyy/MM/dd`` tree of text logs: one row per line.

    Without a ``pattern`` all files under ``root`` are read, at any depth.
    Returns ``path`` (relative to ``root``), ``line_no`` (1-based in its file)
    and ``value``.  By default only ``\\n`` ends a line, so trailing carriage
    returns stay in ``value`` as they were received.  With ``line_sep=None`` a
    line ends at ``\\n``, ``\\r\\n`` or ``\\r``.  Counting reads the tree once.
    """
    qualified = _qualified(spark, root.rstrip("/"))
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    lines = (reader.text(f"{qualified}/{pattern}") if pattern
             else reader.option("recursiveFileLookup", True).text(qualified))
    raw = (lines
           .select("value",
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored(raw.groupBy("_file", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
                    .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    if splits.count() <= SPLITS_IN_MEMORY:
        splits = F.broadcast(splits)
    # File metadata spells the scheme its own way; match the root's path part.
    root_path = spark.sparkContext._jvm.java.net.URI(qualified).getPath().rstrip("/") + "/"
    rel = F.substr(F.col("_file"), F.locate(root_path, F.col("_file")) + len(root_path))
    return (raw.join(splits, ["_file", "_block"])
            .select(rel.alias("path"), (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "value"))


def _qualified(spark: SparkSession, root: str) -> str:
    """The root as the fully qualified URI that file metadata reports."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toUri().toString().rstrip("/")


def with_path_date(raw: DataFrame, path_col: str = "path", out: str = "line_date") -> DataFrame:
    """Date every line from the ``/yyyy/MM/dd/`` run of its file path."""
    from seatrace.functions.dates import path_date
    return raw.withColumn(out, path_date(F.col(path_col)))


def read_id_list(spark: SparkSession, path: str, list_name: str | None = None) -> DataFrame:
    """Read a text id list (one id per line) as ``list_name, line_no, value`` lines."""
    lines = read_raw_log(spark, path.rsplit("/", 1)[0], path.rsplit("/", 1)[1])
    name = F.lit(list_name) if list_name else F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1)
    return lines.select(name.alias("list_name"), "line_no", "value")
