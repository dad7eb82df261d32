"""Prepare the documents table for training, stage by stage.

Each stage reads the table that the one before it stored. The first four drop
documents and keep the columns; the last returns the token ids of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.byte_bpe import encode_documents, read_ranks
from usagelens.llm.content_sort import exact_duplicates
from usagelens.llm.decontamination import find_benchmark_passages
from usagelens.llm.language_id import fit_languages, identify_languages
from usagelens.llm.ngram_join import similar_documents
from usagelens.llm.text import read_corpus_table
from usagelens.sources.tables import work_dir


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` except the ids in ``dropped``; rows without an id stay."""
    return documents.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def known_language(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit two languages nearly as well.

    Where no text is labelled with its language, only those without letters go.
    """
    model = fit_languages(documents)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    named = identify_languages(documents, model)
    return named.where("lang_pred <> 'und' and not lang_ambiguous").select(*documents.columns)


def one_of_equal(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(documents, exact_duplicates(documents).where("not kept"))


def one_of_similar(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Keep the first document of each class of similar texts."""
    return _without(documents, similar_documents(documents).where("doc_id <> class_id"))


def without_benchmarks(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark."""
    found = find_benchmark_passages(documents, read_corpus_table(spark, table_dir, "benchmark"))
    return found.where(F.size("benchmark_hits.spans") == 0).select(*documents.columns)


def token_ids(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """The token ids of every document, checked to decode to its text."""
    encoded = encode_documents(documents, read_ranks())
    return encoded.select("doc_id", "token_ids", (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", one_of_equal),
    ("similar_documents", one_of_similar),
    ("benchmark_passages", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    documents = read_corpus_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, documents, table_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
