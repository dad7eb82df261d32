"""Zipped usage exports: many archives, each holding one or more CSV exports.

Spark's CSV source cannot read inside a zip, and an archive cannot be split,
so the work is spread across archives: ``binaryFile`` lists them, and a
``mapInPandas`` step streams each member line by line in bounded Arrow
batches (no member is ever held whole as one value). The lines then go
through the same header mapping and typing as the stored exports.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources import exports

LINE_SCHEMA = "archive string, member string, modified_time timestamp, line_number long, line string"
LINE_SCHEMA_COLUMNS = ["archive", "member", "modified_time", "line_number", "line"]

# Lines per Arrow batch handed back to Spark while a member is streamed.
BATCH_LINES = 20000


def read_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """The archives in ``folder`` as (path, modificationTime, length, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    if not member.lower().endswith(".csv"):
                        continue
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        rows: list[tuple] = []
                        for number, line in enumerate(text, start=1):
                            rows.append((path, member, modified, number, line.rstrip("\r\n")))
                            if len(rows) >= BATCH_LINES:
                                yield pd.DataFrame(rows, columns=LINE_SCHEMA_COLUMNS)
                                rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=LINE_SCHEMA_COLUMNS)


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per line of every CSV member of every archive."""
    raw = archives.select("path", "modificationTime", "content").mapInPandas(_member_lines, LINE_SCHEMA)
    return raw.where(F.length("line") > 0).select(
        F.xxhash64("archive", "member").alias("file_id"),
        F.col("member").alias("file_name"),
        "modified_time",
        "line_number",
        "line",
    )


def usage_rows_from_archives(archives: DataFrame) -> DataFrame:
    """Typed usage-log rows of every member; lines with a wrong field count are left out.

    ``source_file`` is the member's name inside its archive.
    """
    lines = exports.with_headers(archive_lines(archives))
    return exports.typed_rows(lines).select(*exports.LOG_COLUMNS, "source_file")


def load_usage_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Typed usage-log rows from every archive in ``folder``."""
    return usage_rows_from_archives(read_archives(spark, folder, glob))
