"""The log export as raw JSON-lines files in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from usagegauge.config import MAX_BROADCAST_ROWS
from usagegauge.sources.log_lines import LOG_LINE_COLUMNS


def _path_below(spark: SparkSession, folder: str, uri: Column) -> Column:
    """The path of a file relative to the folder it was found in."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    path = F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substr(path, F.instr(path, f"{root}/") + F.lit(len(root) + 1))


def _hashed(files: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hints a narrow table of files to be joined to their lines by hash: a sort would hold the lines' texts in memory."""
    small = files.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    return files.hint("broadcast" if small else "shuffle_hash")


def lines_of_files(log_lines: DataFrame, files: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The lines whose ``file_path`` stands in ``files``."""
    return log_lines.join(_hashed(files.select("file_path"), max_broadcast_rows), "file_path", "left_semi")


def read_log_files(spark: SparkSession, folder: str, pattern: str = "*.jsonl",
                   keep: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """All lines of the log files below ``folder``, as rows of the log line table.

    A line ends at LF, CR or CR LF.  Large files are read by many tasks: every
    split numbers its own lines, and the counts of the splits before it give the
    number within the file.  ``landed_at`` is the file's modification time;
    ``line_id`` tells the lines of one load apart.  ``keep`` may store the lines
    and return the stored ones, so that later steps do not open every file again.
    """
    splits = ["file_path", "_split"]
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
             .select(F.col("value").alias("line"), F.monotonically_increasing_id().alias("line_id"),
                     F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))
    lines = keep(lines)
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    counts = (lines.groupBy(*splits).agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    counts = _hashed(counts)
    number = F.col("_before") + F.col("line_id") - F.col("_first") + 1
    return (lines.join(counts, splits).withColumn("line_no", number.cast("int"))
            .withColumn("file_path", _path_below(spark, folder, F.col("file_path"))).select(*LOG_LINE_COLUMNS))


def line_counts(log_lines: DataFrame) -> DataFrame:
    """Lines of every file, blank ones included."""
    return log_lines.groupBy("file_path").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
