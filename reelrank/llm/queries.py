"""Queries that run each operator with its production settings over the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from reelrank.llm import (
    language,
    lm_scoring,
    packing,
    personal_data,
    quality,
    sentence_pieces,
)
from reelrank.llm.corpus import assign_fold, read_documents, get_tokenizer_path
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.simhash import find_near_duplicates
from reelrank.llm.substring_dedup import remove_duplicate_substrings

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible SentencePiece segmentation of each document and check that it round-trips."""
    encoded = sentence_pieces.encode(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_pieces"), "ids", "lossless"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id"
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumn(
        "text_sha256", lower(F.hex("text_sha256"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its cleaned text and whether it passes the quality filter."""
    cleaned = quality.clean_documents(read_documents(spark, data_dir))
    counts_by_rule = {
        f"n_{rule}_lines": col("removed_lines")[rule].cast("bigint")
        for rule in quality.LINE_RULES
    }
    return cleaned.withColumns(counts_by_rule).drop("removed_lines")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token windows and return the position of each piece."""
    return piece_manifest(
        packing.pack_documents(
            read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
        )
    ).drop("ids")


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their lengths in tokens."""
    length = size("ids").cast("bigint").alias("length")
    return pieces.select(
        "doc_id",
        "start",
        length,
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document and summarize the removed and retained bytes."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest for the predefined kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.DISCOVERED_KIND
    )
    return personal_data.find_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind)
            for kind in personal_data.PII_PATTERNS
            if kind != personal_data.DISCOVERED_KIND
        ),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 4) == 2
    predictions = language.identify_languages(docs, language.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a probabilistic suffix tree, holding out a fifth of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 5) == 1
    model, scores = lm_scoring.fit_and_score(docs, ~held_out)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = scores.withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
