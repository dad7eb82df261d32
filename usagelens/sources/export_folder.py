"""Usage exports as CSV files in a folder: list them, pick the newest, load them all.

The files are read by Spark's own readers, so the folder can lie in any store
that Spark reaches, and a large file is split over tasks at its line ends.
Each file's header is found once and attached to its lines by file path; from
there on the lines are parsed like those of stored exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_CONFIG
from usagelens.sources import exports
from usagelens.sources.sinks import stage
from usagelens.sources.tables import use_utc

# Three control characters in a row never stand in an export, so each line is read as one value.
WHOLE_LINES = {"sep": "\x01\x02\x03", "quote": "", "escape": "", "nullValue": "\x01\x02\x03", "emptyValue": "", "maxCharsPerColumn": "-1"}


def _decoded(name: Column) -> Column:
    """A file name as it was given; Spark reports it as part of an address."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def list_exports(spark: SparkSession, folder: str, pattern: str = DEFAULT_CONFIG.export_pattern) -> DataFrame:
    """The export files under ``folder``, from the store's listing alone: no file is opened.

    ``file_id`` is a hash of the path. Subfolders count.
    """
    use_utc(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    listed = files.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_time"),
        F.col("length").alias("n_bytes"),
        "path",
    )
    return exports.export_files_matching(listed, pattern)


def latest_exports(spark: SparkSession, folder: str, pattern: str = DEFAULT_CONFIG.export_pattern) -> DataFrame:
    """The newest export file(s) under ``folder``, all ties kept, with a normalised name."""
    return exports.latest_snapshot(list_exports(spark, folder, pattern), pattern)


def read_usage_csv(spark: SparkSession, paths: str | list[str], header_path: str, pattern: str = DEFAULT_CONFIG.export_pattern) -> DataFrame:
    """Typed usage-log rows of every export file under ``paths``, with its name as ``source_file``.

    Headers may differ between files in spelling, order and line ends. Lines
    whose field count differs from their header's are left out. The headers
    are stored at ``header_path`` first: from its size Spark knows whether they
    can be sent to all tasks or must be joined by path.
    """
    use_utc(spark)
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    where = F.col("_metadata.file_path").alias("path")
    wanted = _decoded(F.col("_metadata.file_name")).rlike(pattern)

    starts = reader.text(paths).where(wanted & (F.col("_metadata.file_block_start") == 0))
    starts = starts.select(where, "value", F.monotonically_increasing_id().alias("at"))
    first = starts.groupBy("path").agg(F.min_by("value", "at").alias("line"))
    headers = stage(first.select("path", exports.header_names(_line_end_cut("line")).alias("header")), header_path)

    lines = reader.options(**WHOLE_LINES, header=True).schema("line string").csv(paths).where(wanted)
    lines = lines.select(
        where,
        _decoded(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_time"),
        _line_end_cut("line").alias("line"),
    )
    parsed = lines.join(headers, "path").select(
        "*", F.xxhash64("path").alias("file_id"), F.lit(None).cast("long").alias("line_number"), F.size("header").alias("header_fields")
    )
    return exports.typed_rows(exports.with_fields(parsed)).select(*exports.LOG_COLUMNS, "source_file")


def _line_end_cut(line: str) -> Column:
    """The line without the carriage return that may stand before its newline."""
    return F.regexp_replace(line, r"\r\z", "")
