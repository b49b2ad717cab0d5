"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import time

import pytest

from cupel.llm.pii import PII_TYPES, find_pii, find_spans, redact_pii
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find unobfuscated PII spans using backtracking regexes."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn = sum(
                (2 * d - 9 * (d > 4)) if n % 2 else d for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def test_unobfuscated_spans_match_reference_regexes_on_random_text():
    rng, seen_kinds = random.Random(1), set()
    fragments = [*"..@@ -+_%()aé", "b.c", "1.", "0255.", "256", "555 ", "4111", "+1"]
    fragments += [" dot ", " two", "３"]
    for _ in range(8_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        spans = find_spans(text)
        assert [span[:3] for span in spans if not span.disguised] == reference_spans(
            text
        ), text
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds == set(PII_TYPES)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "kim [at] mail [dot] test"),
        ("email", "Kim DOT Lee AT mail DOT test"),
        ("email", "kim(at)mail.test"),
        ("email", "kim @ mail . test"),
        ("email", "ｋｉｍ＠ｍａｉｌ．ｔｅｓｔ"),
        ("email", "kim@m\N{CYRILLIC SMALL LETTER A}il.test"),
        ("email", "kim​@​mail\xad.test"),
        ("email", "kim%40mail%2Etest"),
        ("email", "&#107;im&#x40;mail&period;tes&#84;"),
        ("email", "k i m @ m a i l . t e s t"),
        ("email", "kim  [[ at ]]  mail  [dot]  test"),
        ("email", "kim_at_mail_dot_test"),
        ("email", "kim-at-my-mail-dot-test"),
        ("email", "kim underscore lee [at] my dash mail [dot] test"),
        ("email", "kim arroba mail punto test"),
        ("email", "kim (arobase) mail (point) test"),
        ("email", "kim ät mail punkt test"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot four four"),
        ("card", "𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏"),
        ("card", "four one one one 1111 1111 111 one"),
        ("card", "4O12 8888 8888 1881"),
        ("phone", "plus one five five five, five five five, zero one zero zero"),
        ("card", "4111.1111.1111.1111"),
        ("card", "3782 / 822463 / 10005"),
        ("card", "4111  1111  1111  1111"),
        ("phone", "plus double four two oh seven nine four six oh triple zero"),
        ("phone", "%2B44%2020%207946%200000"),
        ("phone", "+49 eins fünf eins 2345 678"),
        ("phone", "+٤٤ ٢٠ ٧٩٤٦ ٠٠٠٠"),
    ],
)
def test_obfuscated_pii_maps_to_original_text_offsets(kind, written):
    text = f"İ 😀 one two [dot] so​​ft: {written} is it, three times."
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ]
    assert actual == [(kind, written, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.test today.",
        "Tea @ 3.50 each.",
        "One, two dot the i.",
        "v1.2.3",
        "We met at some point today.",
        "Follow @kim.lee for 100%25 more, oh oh.",
        "In 2019/2020/2021/2023 we made a dash for it.",
        generate_text(1),
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_complete_phone_number_excludes_trailing_number_word():
    assert find_spans("+1 (555) 555-0100 one day") == [("phone", 0, 17, False)]


def test_adjacent_numbers_are_detected_as_separate_spans():
    text = "+1 (555) 555-0100 4111111111111111 192.0.2.1 5555555555554444"
    actual = [text[span.start : span.end] for span in find_spans(text)]
    assert actual == [
        "+1 (555) 555-0100",
        "4111111111111111",
        "192.0.2.1",
        "5555555555554444",
    ]


def test_adversarial_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    fragments = ["a", "1", "a@", "1.", "+1 ", " at a.", "one ", "a@b.cd one "]
    for fragment in [
        *fragments,
        " ",
        "a-at-",
        "a b @ ",
        "%40",
        "&#64;",
        "1111.",
        "1 oh ",
    ]:
        find_spans(fragment * 30_000 + "@")
    assert time.process_time() - start_time < 20


def test_redacts_obfuscated_and_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "Ask j\N{CYRILLIC SMALL LETTER O}hn@mail.test or 192.0.2.1!": "Ask [EMAIL] or [IP]!",
        "root@192.0.2.1, +1 555 555 0100, 4111-1111-1111-1111": "[EMAIL], [PHONE], [CARD]",
    }
    redacted_df = redact_pii(documents(spark, [*cases, *EDGE_CASE_TEXTS]))
    assert collect_ordered(redacted_df, "text") == [*cases.values(), *EDGE_CASE_TEXTS]
    assert not any(collect_ordered(find_pii(redacted_df), "spans"))
