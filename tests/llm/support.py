"""Small corpora and helpers for the operator tests. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cupel.session import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "two words",
    "1234 5678 !?",
    "İstanbul ǅ straße ΣΑΣ",
    "no\xa0break line\x1cunit\x85next\x00nul",
    "👩‍👩‍👧 中文字符 हिन्दी é",
    "it's we'll 'tis ''s <|endoftext|> <s> ▁ </s>",
    "x" * 20_000,
    "some words come again and again, " * 3_000,
]


def generate_text(
    seed: int, words: int = 80, syllables: str = "ka lo mi ren tas vu eb or the in"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    random_words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (
        " ".join(random_words[start : start + 10]) for start in range(0, words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, texts, lang: str | None = "xx") -> DataFrame:
    """Create a documents DataFrame from ``texts``, with a single source and IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def collect_ordered(df: DataFrame, col_name: str, sort_key: str = "doc_id") -> list:
    """Collect the values of one column, ordered by ``sort_key``."""
    return (
        df.select(sort_key, col_name).toArrow().sort_by(sort_key)[col_name].to_pylist()
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a corpus table without Spark and return its rows sorted by the first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in a folder."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return connection.sql(sql).to_arrow_table()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
