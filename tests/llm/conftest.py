from __future__ import annotations

import math
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel import Workspace
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import get_physical_plan

# Names that the operators use for output and temporary columns.
CONFLICTING_COLUMNS = (
    "id node digest score language quality spans share size taken target token_ids decoded matches "
    "held_out kept n_tokens fingerprint component_id lot family _source _cut _share _epoch _salt "
    "_identity _place _language _redacted _taken tokens a.b"
).split()


def _write_corpus(folder: Path, keep_rows: bool) -> str:
    # The email address is synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_text, range(40)),
        generate_text(0),
        f"{generate_text(50)} Ask kim@mail.test now.",
    ]
    ids = range(len(texts))
    vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 0, 0]]
    vectors += [
        [math.cos(n / 20), math.sin(n / 20)] for n in [*range(20), *range(40, 60), 3, 3]
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [None if n % 7 == 0 else "xx" for n in ids],
            "source": [[None, "", "null", "é", "Z", "😀", "￮"][n % 7] for n in ids],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "labels": {
            "doc_id": [*ids, 999],
            "quality": [[1, 1, 0, None][n % 4] for n in [*ids, 0]],
            "toxic": [[0, 0, 0, 1, None][n % 5] for n in [*ids, 0]],
        },
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": [None if n % 9 == 8 else n % 2 for n in range(len(vectors))],
        },
    }
    for name, columns in tables.items():
        num_rows = len(next(iter(columns.values())))
        table = pa.table(
            columns | dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * num_rows)
        )
        pq.write_table(table if keep_rows else table[:0], folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, duplicates, empty and long texts, and conflicting column names."""
    return _write_corpus(tmp_path_factory.mktemp("odd_corpus"), keep_rows=True)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), keep_rows=False)


@pytest.fixture
def grid_joins(monkeypatch):
    """Record the strategy of every grid cell join in the physical plans of materialized results."""
    join_strategies = []
    original_materialize = Workspace.materialize

    def materialize_spy(space, df):
        join_strategies.extend(re.findall(r"(\w+Join) \[cell#", get_physical_plan(df)))
        return original_materialize(space, df)

    monkeypatch.setattr(Workspace, "materialize", materialize_spy)
    return join_strategies
