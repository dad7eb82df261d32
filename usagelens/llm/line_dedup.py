"""Remove passages that were seen before, by windows of three consecutive lines.

Every three consecutive lines form a window; windows overlap. A text of fewer
lines is one window of its own length. Of each window that occurs more than
once, over all documents, the first occurrence stays, and the lines that later
ones cover are removed. A removed line always has an earlier copy that stays,
however the windows overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import read_corpus_table

WINDOW_LINES = 3


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window with a visible character: document, its text's hash, first line, 96-bit key."""
    lines = F.split("text", "\n")
    starts = F.when(F.col("text").isNotNull(), F.sequence(F.lit(0), F.greatest(F.size(lines) - WINDOW_LINES, F.lit(0))))
    window = F.explode(F.transform("starts", lambda at: F.struct(at.alias("at"), F.slice("lines", at + 1, WINDOW_LINES).alias("lines"))))
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"), starts.alias("starts"))
        .select("doc_id", "text_key", window.alias("window"))
        .where(F.array_join("window.lines", "").rlike(r"\S"))
        .select("doc_id", "text_key", "window.at", F.xxhash64("window.lines").alias("key"), F.hash("window.lines").alias("check"))
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages, with ``n_lines`` and ``removed_lines``.

    ``removed_lines`` holds the positions (from 0) that left ``text``. Order is
    by ``doc_id``, then line. A text of one or two lines goes as a whole where
    an earlier text equals it, and stays where it only repeats a part of a
    longer one. Windows of blanks alone do not count.

    NULL texts stay NULL with no lines. Rows that share a ``doc_id`` are taken
    as one document: equal ones do not repeat each other and lose the same
    lines, and different ones lose only lines of their own. A NULL ``doc_id``
    comes first in the order. Further columns pass through; columns with these
    two names are replaced.
    """
    documents = documents.drop("n_lines", "removed_lines")
    windows = _windows(documents)
    place = F.struct("doc_id", "at")
    repeated = (
        windows.groupBy("key", "check")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last")
        .select("key", "check", "first")
    )
    removed = (
        windows.join(repeated, ["key", "check"])
        .where(place > F.col("first"))
        .groupBy(F.col("doc_id").alias("removed_from"), F.col("text_key").alias("removed_text"))
        .agg(F.collect_set("at").alias("starts"))
    )
    lines = F.split("text", "\n")
    end = F.least(F.lit(WINDOW_LINES), F.size(lines)) - 1
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform("starts", lambda at: F.sequence(at, at + end)))))
    same_text = F.col("doc_id").eqNullSafe(F.col("removed_from")) & (F.xxhash64("text") == F.col("removed_text"))
    joined = documents.join(removed, same_text, "left")
    marked = joined.withColumn("n_lines", F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).cast("long")).withColumn(
        "removed_lines", F.coalesce(covered, F.array().cast("array<int>"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    text = F.when(F.size("removed_lines") == 0, F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.element_at(lines, at + 1)), "\n")
    )
    return marked.withColumn("text", text).select(*documents.columns, "n_lines", "removed_lines")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its repeated passages removed."""
    documents = read_corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select(
        "doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "text"
    )
