"""Tests for license detection. The surrounding texts and the edits are synthetic."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest

from cupel.llm.jobs import license_matches
from cupel.llm.license_templates import (
    LicenseTemplate,
    load_templates,
    standard_templates,
)
from cupel.llm.licenses import LicenseIndex, extend, find_licenses, winnow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    stored,
)

TEMPLATES = standard_templates()
INDEX = LicenseIndex(TEMPLATES)
MIT = TEMPLATES[0].text.strip()


def test_each_template_matches_only_itself():
    for template in TEMPLATES:
        commented = "\n# ".join(
            textwrap.wrap(template.text.strip(), 50, break_long_words=False)
        )
        text = f"İ {generate_text(1)}\n# {commented}\n{generate_text(2)}"
        (match,) = INDEX.scan(text)
        assert (match.license, match.form, match.coverage) == (*template[:2], 1)
        assert text[match.start : match.end] == commented.rstrip("./")


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        (
            "Available under the Creative Commons Attribution-ShareAlike License 4.0",
            "CC-BY-SA-4.0",
        ),
        (
            "Licensed under a Creative Commons Attribution-NoDerivs 3.0 License",
            "CC-BY-ND-3.0",
        ),
        ("<a href='https://creativecommons.org/licenses/by-nc/4.0/'>", "CC-BY-NC-4.0"),
        ("This photo is licensed under CC BY-SA 2.5.", "CC-BY-SA-2.5"),
        ("Licensed under the GPLv3 or later.", "GPL-3.0-or-later"),
        ("Licensed under GPLv3.", "GPL-3.0-only"),
        ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0"),
        (
            "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007",
            "LGPL-3.0-only",
        ),
    ],
)
def test_common_notice_variants_resolve_to_spdx_ids(notice, expected):
    assert [
        match.license
        for match in INDEX.scan(f"{generate_text(1)} {notice} {generate_text(2)}")
    ] == [expected]


def test_detects_long_templates_from_directory_alongside_standard_templates(tmp_path):
    with pytest.raises(FileNotFoundError):
        load_templates(str(tmp_path))
    license_text = generate_text(
        7, 3_000, syllables="pa qui zo nu fex dra wim sho bly cu"
    )
    (tmp_path / "House-1.0.txt").write_text(license_text)
    index = LicenseIndex([*TEMPLATES, *load_templates(str(tmp_path))])
    matches = index.scan(
        f"{generate_text(8)} {license_text[:9_000]} {license_text[9_050:]} {MIT}"
    )
    assert [match.license for match in matches] == ["House-1.0", "MIT"]
    assert 0.99 < matches[0].coverage < 1


def test_edited_license_yields_single_match_with_lower_coverage():
    words = MIT.split()
    edited = [
        *words[:20],
        "changed",
        *words[21:60],
        *generate_text(3, 12).split(),
        *words[60:],
    ]
    (match,) = INDEX.scan(" ".join(edited[:100] + edited[110:]))
    assert match.license == "MIT" and match.start == 0 and 0.9 < match.coverage < 0.95


@pytest.mark.parametrize(
    "text",
    [
        MIT[:300],
        "Released under the Acme License.",
        "All rights matter.",
        generate_text(4, 5_000),
    ],
)
def test_fragments_and_lookalikes_do_not_match(text):
    assert INDEX.scan(text) == []


def test_reports_every_occurrence_in_long_text():
    text = f"{generate_text(5, 50_000)} {MIT} {MIT} " + "All rights reserved. " * 500
    assert [match.form for match in INDEX.scan(text)] == ["text"] * 2 + ["notice"] * 500


def test_winnowing_selects_minimum_hash_in_every_window():
    hashes = np.random.default_rng(1).integers(0, 20, 500)
    selected = winnow(hashes, 6)
    assert len(selected) < 200
    for start in range(495):
        in_window = selected[(selected >= start) & (selected < start + 6)]
        assert hashes[in_window].min() == hashes[start : start + 6].min()


@pytest.mark.parametrize("band", [0, 2, 30])
def test_banded_alignment_matches_naive_dynamic_programming(band):
    rng = random.Random(band)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randrange(14)) for _ in range(2))
        dp = {(0, 0): (0, 0)}
        for i, j in np.ndindex(len(a) + 1, len(b) + 1):
            is_match = i and j and a[i - 1] == b[j - 1]
            moves = {(i - 1, j): (-1, 0), (i, j - 1): (-1, 0)}
            moves[i - 1, j - 1] = (2, 1) if is_match else (-1, 0)
            if (i or j) and abs(i - j) <= band:
                dp[i, j] = max(
                    tuple(np.add(dp[prev], moves[prev])) for prev in moves if prev in dp
                )
        assert extend(np.array(a), np.array(b), band)[:2] == max(dp.values())


def test_find_licenses_handles_custom_templates_and_edge_case_texts(spark):
    index = LicenseIndex(
        [LicenseTemplate("House", "notice", "For use within the house only")]
    )
    docs = documents(spark, ["😀 for use within the HOUSE only!", *EDGE_CASE_TEXTS])
    matches, *edge_case_matches = collect_ordered(
        find_licenses(docs, index), "licenses"
    )
    assert [tuple(match.values()) for match in matches] == [
        ("House", "notice", 2, 31, 1)
    ]
    assert edge_case_matches == [[]] * len(EDGE_CASE_TEXTS)


def test_job_flags_exactly_the_documents_mentioning_license_or_rights(
    spark, medium_dir
):
    texts = [doc["text"] for doc in stored(medium_dir, "documents")]
    expected = [bool(re.search("(?i)license|rights", text)) for text in texts]
    matches = collect_ordered(license_matches(spark, medium_dir), "licenses")
    assert any(expected) and list(map(bool, matches)) == expected
