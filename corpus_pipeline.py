"""Pipeline that converts raw documents into packed training windows.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the columns of `documents`. Rows with a null `doc_id` are dropped by the first stage that sees them, and every stage
accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import language, packing, personal_data
from reelrank.llm.corpus import read_documents, get_tokenizer_path
from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.queries import BYTE_TOKENIZER, piece_manifest
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.session import build_session, spooled


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents. Drop texts that are unrecognized, null or have no letters."""
    return language.drop_unknown_languages(docs, language.fit(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash fingerprints linked by a Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. All documents are retained, and null texts stay null."""
    return personal_data.redact(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token windows. Return one row per piece, with its ids and position."""
    return piece_manifest(
        packing.pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spooled(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training windows."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("reelrank corpus pipeline"), options.data).write.parquet(
        options.out
    )
