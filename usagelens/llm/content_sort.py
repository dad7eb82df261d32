"""Exact de-duplication of documents by sorting their content.

The texts are range-partitioned by sampled splitters and sorted inside each
partition, so equal texts lie next to each other; each text is then compared
with its neighbour. Splitters order by the first characters, the digest and
the id, which keeps what Spark samples for them short and spreads a text with
very many copies over several partitions. Only the first and last run of equal
texts of a partition can go on elsewhere; those few are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from usagelens.llm.text import read_corpus_table
from usagelens.sources.tables import work_dir

HEAD_CHARS = 32


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a sorted partition, with its run's size and last id.

    The ids of an open run are held back until it ends; the texts are not.
    """
    held: list[pa.Array] = []
    held_digest = last_text = None
    at_start = True

    def rows(ids: pa.Array, digests: pa.Array, starts: np.ndarray, edges: list[int]) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        run = np.repeat(np.arange(len(starts)), sizes)
        edge = np.isin(np.arange(len(starts)), edges)
        leads = np.zeros(len(ids), bool)
        leads[starts] = True
        return pa.record_batch(
            [ids, digests, ids.take(pa.array((starts + sizes - 1)[run])), pa.array(sizes[run].astype(np.int64)), pa.array(edge[run]), pa.array(leads)],
            names=["doc_id", "text_sha256", "keep_id", "group_size", "edge", "leads"],
        )

    def close_held(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        return rows(ids, pa.array([held_digest] * len(ids)), np.array([0]), [0] if edge else [])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts, digests = batch.column("doc_id"), batch.column("text"), batch.column("text_sha256")
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False).astype(bool)
        starts = np.flatnonzero(np.concatenate([[texts[0] != last_text], differs]))
        first = int(starts[0]) if len(starts) else batch.num_rows
        if first:
            held.append(ids[:first])
        if len(starts):
            if held:
                yield close_held(at_start)
                at_start = False
            last = int(starts[-1])
            if last > first:
                yield rows(ids[first:last], digests[first:last], starts[:-1] - first, [0] if at_start else [])
                at_start = False
            held, held_digest = [ids[last:]], digests[last].as_py()
        last_text = texts[-1]
    if held:
        yield close_held(True)


def exact_duplicates(documents: DataFrame, keep_largest: bool = True) -> DataFrame:
    """Per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are equal if their whole texts are; of a group the largest
    ``doc_id`` stays, or the smallest with ``keep_largest=False``.

    NULL counts as the empty text, so all empty documents form one group. A
    NULL ``doc_id`` stays only if its group has no other id. Repeated rows
    each count and share one decision. Further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select("doc_id", text.alias("text")).select(
        "*", F.sha2("text", 256).alias("text_sha256"), F.substring("text", 1, HEAD_CHARS).alias("head")
    )
    by_id = F.asc_nulls_first("doc_id") if keep_largest else F.desc_nulls_first("doc_id")
    schema = StructType(
        [keyed.schema["doc_id"], keyed.schema["text_sha256"]]
    ).add("keep_id", keyed.schema["doc_id"].dataType).add("group_size", LongType()).add("edge", BooleanType()).add("leads", BooleanType())
    path = work_dir(documents.sparkSession, "equal-texts")
    (
        keyed.repartitionByRange("head", "text_sha256", by_id)
        .sortWithinPartitions("head", "text_sha256", "text", by_id)
        .drop("head")
        .mapInArrow(_equal_runs, schema)
        .write.parquet(path)
    )
    runs = documents.sparkSession.read.schema(schema).parquet(path)
    last = F.max if keep_largest else F.min
    split = (
        runs.where("edge and leads")
        .groupBy("text_sha256")
        .agg(last("keep_id").alias("whole_keep_id"), F.sum("group_size").alias("whole_size"))
    )
    # at most two rows per partition of the sort
    joined = runs.join(F.broadcast(split), "text_sha256", "left")
    keep_id = F.when(F.col("whole_size").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def equal_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact_duplicates(read_corpus_table(spark, table_dir, "documents"))
