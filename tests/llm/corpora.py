"""Small test corpora. All text is synthetic, including the addresses, card numbers and corrupted parts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import create_literal_table
from tests.llm.plain import Corpus

SYLLABLES = {
    "north": ["ka", "tor", "sku", "ven", "rik", "ø", "hal", "dy"],
    "south": ["la", "mi", "ño", "que", "sa", "be", "ci", "po"],
    "east": ["жи", "ва", "ло", "ст", "ре", "ну", "ка", "ом"],
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "version",
    "row",
    "bits",
    "kept",
    "spans",
    "rank",
    "verdict",
    "start",
    "count",
    "ids",
    "score",
    "_salt",
]


def generate_prose(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random text with about ten words per sentence and three sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0] for word in words
        ).rstrip(". \n")
        + "."
    )


def build_edge_case_corpus() -> Corpus:
    """Build a corpus with exact and near duplicates, shared passages, junk, and extreme ids and texts.

    One duplicate group holds a third of the rows.
    """
    rng = random.Random(7)
    base = generate_prose(rng, 400)
    passage = generate_prose(rng, 120)
    long_text = generate_prose(rng, 45_000, "south")
    texts = [
        *(
            None,
            "",
            " ",
            "\n\n",
            "\t\x0b\x0c\r ",
            "a",
            "A b",
            "12345 !!",
            "\0\0 \0",
            "\x1c\x85\xa0  x",
        ),
        *(
            "İß ǅ ▁lead ▁",
            " two  spaces ",
            "🎬" * 60,
            "é" * 70,
            "a" * 110,
            "ab" * 400,
            "Echo " * 300,
        ),
        *(
            "it's <|endoftext|> they'll\n\n<|endoftext|>  \n x",
            "same line.\n" * 9,
            "7" * 3000,
            "x" * 3000 + "@",
        ),
        *(
            base,
            base,
            base.replace(" ", " \t"),
            f" {base}",
            base.upper(),
            base + " tail.",
            base[:700] + base[720:],
        ),
        *(
            long_text,
            long_text[100_000:] + passage,
            passage[:100],
            passage[:99],
            passage + passage,
        ),
        "ä@b.c a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 99999999999.1.1.1",
        "🎬 4111 1111 1111 1111, 4111-1111-1111-1112 +4111111111119 +1 (017) 555-7713. +12 1.2.3.4@5.6",
        *(
            f"{generate_prose(rng, 30)}\n{passage}\n{generate_prose(rng, 30)}"
            for _ in range(8)
        ),
        *(
            generate_prose(rng, rng.randint(1, 300), rng.choice(list(SYLLABLES)))
            for _ in range(40)
        ),
        *[generate_prose(rng, 90)] * 40,
    ]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts) - 5)]
    rng.shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def corpus_to_df(spark: SparkSession, corpus: Corpus | list[tuple]) -> DataFrame:
    """Convert a corpus to a (doc_id, text) DataFrame with at most three partitions."""
    rows = list(corpus.items()) if isinstance(corpus, dict) else corpus
    return create_literal_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def detect_language(text: str | None) -> str | None:
    """Return the language whose syllables cover the most text, or None if no language covers more than half."""
    coverage = {
        lang: sum(
            (text or "").count(syllable) * len(syllable) for syllable in syllables
        )
        for lang, syllables in SYLLABLES.items()
    }
    return (
        max(coverage, key=coverage.get)
        if 2 * max(coverage.values()) > len(text or "")
        else None
    )


def write_documents(folder: Path, rows: list[tuple], n_files: int = 3) -> str:
    """Write (doc_id, text) rows as the `documents` table, adding a null `source` and the `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([detect_language(text) for _, text in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    table = pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in CONFLICTING_COLUMNS}
    )
    (folder / "documents.parquet").mkdir(parents=True)
    for file_index in range(n_files):
        pq.write_table(
            table[file_index::n_files],
            folder / "documents.parquet" / f"{file_index}.parquet",
        )
    return str(folder)


def read_corpus(folder: str) -> Corpus:
    """Read the `documents` table as {doc_id: text}."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
