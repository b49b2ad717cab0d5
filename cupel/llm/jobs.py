"""Corpus reporting jobs. Each applies one operator to a directory of Parquet tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for some of them
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label). Every job returns one row
per document or vector. Tokenizer files are read from ``TOKENIZER_DIR`` by default.

Where a job's result, or its model-independent columns, can be expressed in SQL, the constant after
the job holds the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    transform,
)

from cupel.llm.bpe import Vocabulary, round_trip_texts
from cupel.llm.embeddings import CosineLinker
from cupel.llm.language import identify_languages, fit_language_profiles
from cupel.llm.license_templates import standard_templates
from cupel.llm.licenses import LicenseIndex, find_licenses
from cupel.llm.mixing import MixConfig
from cupel.llm.pii import PII_TYPES, find_pii
from cupel.llm.quality import score_quality, train_quality_model
from cupel.llm.simhash import SimHash
from cupel.llm.tasks import spread
from cupel.llm.token_counts import PieceCounter, count_tokens
from cupel.llm.toxicity import train_toxicity_model, score_toxicity
from cupel.sources.workspace import Workspace

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2)
TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

# Predicates for the documents held out from training, so each model's accuracy can be evaluated.
TOXICITY_HOLD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 0"
LANGUAGE_HOLD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for per-document processing."""
    return spread(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file. Only the driver reads the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums for comparing runs."""
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    return round_trip_texts(
        read_documents(spark, data_dir), vocabulary, packed=True
    ).selectExpr(
        "doc_id",
        "length(tokens.ids) div 4 AS n_tokens",
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({TOXICITY_HOLD_OUT})")
    return score_toxicity(
        docs, train_toxicity_model(docs, labels), into="score"
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by type, and list all spans, obfuscated or not."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return (
        find_pii(read_documents(spark, data_dir))
        .selectExpr("doc_id", "spans", "filter(spans, s -> NOT s.disguised) AS plain")
        .select(
            "doc_id",
            *(
                expr(f"bigint(size(filter(plain, s -> s.kind = '{k}'))) AS n_{k}")
                for k in PII_TYPES
            ),
            sha2(format_spans("plain"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
            expr("bigint(size(spans) - size(plain)) AS n_disguised"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and predict whether to keep each document."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "quality.*")


QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^ \t-\r]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    allocations = TRAINING_MIX.allot(Workspace(spark), read_documents(spark, data_dir))
    return allocations.select("doc_id", "share.*")


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')) AS size
    FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (2 * sum(source_size) OVER unfilled - 0.5 * sum(source_size) OVER ())
        / sum(weight) OVER unfilled AS level
    FROM sources WINDOW unfilled AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size,
    CAST(least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS DOUBLE) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counter = PieceCounter.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    counts = count_tokens(Workspace(spark), read_documents(spark, data_dir), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on 75% of the documents and identify every document's language."""
    docs = read_documents(spark, data_dir)
    profiles = fit_language_profiles(docs.filter(f"NOT ({LANGUAGE_HOLD_OUT})"))
    return identify_languages(docs, profiles).selectExpr(
        "doc_id",
        f"{LANGUAGE_HOLD_OUT} AS held_out",
        "language.name AS lang_pred",
        "language.score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's near-duplicates by cosine similarity, and flag one per group to keep."""
    vectors = read_table(spark, data_dir, "embeddings")
    groups = CosineLinker(min_cosine=0.98).groups(Workspace(spark), vectors)
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS here, b.vec_id AS there FROM usable a JOIN usable b USING (label)
    WHERE here <> there
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98),
reach (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, there FROM reach JOIN links ON other = here)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance 2."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(
        Workspace(spark), read_documents(spark, data_dir)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the span and coverage of every match."""
    docs = read_documents(spark, data_dir)
    index = LicenseIndex(standard_templates())
    return find_licenses(docs, index, into="matches").selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "matches",
    )
