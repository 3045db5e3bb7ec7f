"""Reader for the documents table and DataFrame helpers shared by the operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from reelrank.operators.joins import estimated_bytes

# Composite key of document id and text hash. The hash distinguishes rows that incorrectly share an id.
DOCUMENT_KEY = ["doc_id", "version"]

_MEGABYTES_PER_SPLIT = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning by id if it is too small to give each core an input split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size_mb = estimated_bytes(docs) >> 20
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(min(size_mb, cores), "doc_id")
        if 1 < size_mb < _MEGABYTES_PER_SPLIT * cores
        else docs
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select (doc_id, text) and `extra_cols`, dropping null ids and replacing null text with an empty string."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and the text."""
    return select_texts(docs).select(
        "doc_id", text_version(col("text")).alias("version"), "text"
    )


def text_version(text: Column) -> Column:
    """Hash the text to produce the `version` column of `DOCUMENT_KEY`."""
    return F.hash(text)


def sort_deterministically(corpus: DataFrame) -> DataFrame:
    """Sort `select_texts` output by id hash and text within partitions, so retried tasks form the same blocks."""
    return corpus.sortWithinPartitions(xxhash64("doc_id"), "text")


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a zero-based fold from the id alone, so held-out assignments stay stable as the corpus grows."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, preserving all columns.

    Rows are deduplicated by id, keeping one with the lexicographically smallest text.
    """
    row_structs = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = row_structs.groupBy("doc_id").agg(
        min_by("row", coalesce("row.text", lit(""))).alias("row")
    )
    return deduplicated.join(
        ids.select("doc_id").hint("merge"), "doc_id", "left_semi"
    ).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))
