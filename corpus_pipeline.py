"""Pipeline that converts raw documents into token IDs for a training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, including extra columns with arbitrary names. Any
column may be null, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cupel.functions.columns import unique_column_name
from cupel.llm import jobs
from cupel.llm.bpe import Vocabulary, round_trip_texts
from cupel.llm.language import filter_identified_languages, fit_language_profiles
from cupel.llm.pii import redact_pii
from cupel.llm.tasks import spread
from cupel.session import open_session
from cupel.sources.workspace import Workspace


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    return filter_identified_languages(
        docs, fit_language_profiles(docs.filter(f"NOT ({jobs.LANGUAGE_HOLD_OUT})"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the lowest ID in each group."""
    return jobs.NEAR_DUPLICATE_SIMHASH.deduplicate(Workspace(spark), docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are preserved, and null text stays null."""
    redacted_col = unique_column_name(docs, "_redacted")
    return _replace_text(redact_pii(docs, into=redacted_col), redacted_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ID."""
    sampled_text_col = unique_column_name(docs, "_taken")
    return _replace_text(
        jobs.TRAINING_MIX.apply(Workspace(spark), docs, into=sampled_text_col),
        sampled_text_col,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into ``token_ids``. Null or empty text produces no tokens.

    ``lossless`` indicates whether decoding reproduces the text. All rows are preserved, including
    duplicates.
    """
    vocabulary = Vocabulary.load(jobs.tokenizer_file(jobs.BYTE_VOCABULARY))
    return round_trip_texts(docs, vocabulary).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.ids AS token_ids",
        "tokens.decoded = coalesce(text, '') AS lossless",
    )


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text`` with ``new_text_col`` and update ``n_chars`` where the text changed."""
    is_changed = col(new_text_col) != col("text")
    n_chars = when(is_changed, length(new_text_col)).otherwise(col("n_chars"))
    return docs.withColumns({"n_chars": n_chars, "text": col(new_text_col)}).drop(
        new_text_col
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_documents),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage's output is materialized to shared storage, so losing an executor only affects the
    current stage. Each intermediate result is deleted as soon as the next one is written.
    """
    workspace = Workspace(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, spread(docs), sf_dir))
        workspace.release(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(open_session("corpus-pipeline"), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
