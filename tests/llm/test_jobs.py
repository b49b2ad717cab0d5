"""Test every corpus job on typical, edge-case and empty tables against reference SQL or tokenizers."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm import jobs
from tests.llm.support import run_sql, stored
from tests.llm.test_pii import reference_spans
from tests.support import assert_same_table, get_physical_plan, to_tuples

JOBS = {
    jobs.bpe_round_trip: None,
    jobs.toxicity_scores: None,
    jobs.personal_data: None,
    jobs.quality_verdicts: jobs.QUALITY_COUNTS_SQL,
    jobs.source_mix: jobs.SOURCE_TARGETS_SQL,
    jobs.token_counts: None,
    jobs.languages: None,
    jobs.embedding_groups: jobs.EMBEDDING_GROUPS_SQL,
    jobs.simhash_groups: None,
    jobs.license_matches: None,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, corpus):
    """Run the jobs in a thread pool, since each is mostly idle on tables this small."""

    def run_job(job):
        result_df = job(spark, corpus)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
        )
        return result_df.toArrow().sort_by(result_df.columns[0])

    with ThreadPoolExecutor(5) as pool:
        yield {job: pool.submit(run_job, job) for job in JOBS}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def load_texts(corpus: str) -> dict[int, str]:
    return {doc["doc_id"]: doc["text"] or "" for doc in stored(corpus, "documents")}


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_non_null_result_per_row_and_matches_reference_sql(
    corpus, results, job
):
    result = results[job].result()
    key_column = result.column_names[0]
    input_rows = stored(corpus, "documents" if key_column == "doc_id" else "embeddings")
    assert result[key_column].to_pylist() == [row[key_column] for row in input_rows]
    assert not any(column.null_count for column in result.columns)
    if JOBS[job]:
        expected = run_sql(JOBS[job], corpus)
        assert_same_table(result.select(expected.column_names), expected)


def test_round_trip_digests_match_reference_tokenizer(corpus, results):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_VOCABULARY))
    expected = []
    for doc_id, text in load_texts(corpus).items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), sha256(packed), sha256(decoded)))
    assert to_tuples(results[jobs.bpe_round_trip].result()) == expected


def test_token_counts_match_sentencepiece(corpus, results):
    tokenizer = SentencePieceProcessor(jobs.tokenizer_file(jobs.PIECE_MODEL))
    expected = []
    for doc_id, text in load_texts(corpus).items():
        count = len(tokenizer.encode(text))
        expected.append((doc_id, len(text.encode()), count, count > 4096))
    assert to_tuples(results[jobs.token_counts].result()) == expected


def test_pii_spans_match_reference_regexes(corpus, results):
    expected = []
    for doc_id, text in load_texts(corpus).items():
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in jobs.PII_TYPES]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized.encode()), serialized, 0))
    assert to_tuples(results[jobs.personal_data].result()) == expected


def test_jobs_preserve_duplicate_and_all_null_rows(spark, odd_corpus, tmp_path):
    for name in ("documents", "embeddings", "labels"):
        sample = pq.read_table(f"{odd_corpus}/{name}.parquet")[15:25]
        null_row = pa.Table.from_pylist([{}], sample.schema)
        pq.write_table(
            pa.concat_tables([sample, null_row] * 2), tmp_path / f"{name}.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        for rows in pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS):
            assert Counter(row[0] for row in rows) == Counter(
                [*range(15, 25), None] * 2
            )
            assert set(Counter(map(repr, rows)).values()) == {2}
