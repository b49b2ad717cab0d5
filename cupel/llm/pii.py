"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Identifiers are first matched in the raw text. Transducers then deobfuscate the text and record
their edits, so that matches in the normalized text can be mapped back to source offsets.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cupel.functions.columns import column, unique_column_name
from cupel.llm.characters import INVISIBLE, fold_homoglyphs, lower_preserving_offsets
from cupel.llm.tasks import map_texts

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The pattern also works on reversed text, and needs at most _WHOLE_NUMBER_REACH characters.
_WHOLE_NUMBER = re.compile(r"[0-9]{14}|(?:[0-9]{1,3}\.){3}[0-9]")
_WHOLE_NUMBER_REACH = 14

# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})(?![^\W\d])"
_REPEAT_COUNTS = {None: 1, "double": 2, "triple": 3}
_SPOKEN_DIGIT = rf"(?:(double|triple) )?({_DIGIT_NAME})"

# Spelled-out names of email address symbols in the same languages.
_AT_NAMES = "at|ät|arobase|arroba"
_DOT_NAMES = "dot|punkt|punto"
_JOINERS = {"underscore": "_", "hyphen": "-", "dash": "-"}


def _bracketed(pattern: str) -> str:
    return rf" {{0,3}}+[\[({{<]{{1,2}}+ {{0,3}}+(?:{pattern}) {{0,3}}+[\])}}>]{{1,2}}+ {{0,3}}+"


# The French "point" is also a common English word, so it only matches inside brackets.
_OBFUSCATED_DOT = (
    rf"{_bracketed(rf'{_DOT_NAMES}|point|\.')}| (?:{_DOT_NAMES}) |_dot_|-dot-"
)
# A bare "at" is treated as prose unless it is followed by a domain with an obfuscated dot.
_OBFUSCATED_DOMAIN = rf"[a-z0-9](?:\.?[a-z0-9-]){{0,252}}?(?:{_OBFUSCATED_DOT})"
_OBFUSCATED_AT = rf"{_bracketed(f'{_AT_NAMES}|@')}| @ |(?: (?:{_AT_NAMES}) |_at_|-at-)(?={_OBFUSCATED_DOMAIN})"
# An email address with a space after each character. The local part is limited to 64 characters.
_SPACED_EMAIL = r"(?<!\S)(?:[a-z0-9._+-] ){2,64}+@(?: [a-z0-9.-](?![a-z0-9])){4,}+"
# A card number in standard digit groups, with the same nonstandard separator throughout.
_GROUPED_CARD = r"[0-9](?<![0-9]{2})[0-9]{3}( ?[./_*·-] ?| {2,3}|\t)[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}(?![0-9])"


class Span(NamedTuple):
    """A PII match, with its code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    """A range in a transducer's output and the input range it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites pattern matches from left to right and records each edit.

    Text that does not contain the ``cue`` substring is returned without running the pattern.
    """

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cue: str = ""

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            if replacement != match[0]:
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return (
            self.pattern.sub(rewrite_and_record, text) if self.cue in text else text
        ), edits


def _separate_numbers(space: re.Match) -> str:
    """Prevent a complete card number or IP address from merging with an adjacent number."""
    text, offset = space.string, space.start()
    reversed_prefix = text[max(offset - _WHOLE_NUMBER_REACH, 0) : offset][::-1]
    return (
        ";"
        if _WHOLE_NUMBER.match(text, offset + 1) or _WHOLE_NUMBER.match(reversed_prefix)
        else " "
    )


def _unescape(escape: re.Match) -> str:
    return lower_preserving_offsets(fold_homoglyphs(unquote(html.unescape(escape[0]))))


# Detection runs after each layer, so a later layer cannot destroy a match an earlier one exposed.
_DEOBFUSCATION_LAYERS = (
    (
        Transducer(
            re.compile("&(?:#[0-9]{1,6}|#x[0-9a-f]{1,5}|commat|period|plus);"),
            _unescape,
        ),
        Transducer(re.compile("%[2-7][0-9a-f]"), _unescape),
        Transducer(re.compile(f"{INVISIBLE}{INVISIBLE}*"), lambda _: ""),
        Transducer(
            re.compile(r"[0-9][oil]++(?=[0-9])"),
            lambda match: match[0].translate(str.maketrans("oil", "011")),
        ),
    ),
    (
        Transducer(
            re.compile(_SPACED_EMAIL),
            lambda match: match[0].replace(" ", ""),
            cue=" @ ",
        ),
        Transducer(
            re.compile(
                rf"(?=[ _\[({{<-][ \[({{<@.aädp])(?:({_OBFUSCATED_AT})|{_OBFUSCATED_DOT}| \. )"
            ),
            lambda match: "@" if match[1] else ".",
        ),
        Transducer(
            re.compile(f" ({'|'.join(_JOINERS)}) "),
            lambda match: _JOINERS[match[1]],
            cue="@",
        ),
        Transducer(
            re.compile(
                rf"(?<![^\W\d]){_SPOKEN_DIGIT}(?:(?:, | |-)(?={_SPOKEN_DIGIT}))?"
            ),
            lambda match: _REPEAT_COUNTS[match[1]] * _DIGITS[match[2]],
        ),
        Transducer(
            re.compile(r" oh(?<=[0-9] oh)\b(?: oh\b)*+"),
            lambda match: "0" * match[0].count("oh"),
        ),
        Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), lambda _: "+"),
    ),
    (
        Transducer(
            re.compile(_GROUPED_CARD), lambda match: match[0].replace(match[1], "")
        ),
        Transducer(re.compile(r" (?=[0-9])(?<=[0-9] )"), _separate_numbers),
    ),
)


def _source_offsets(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Map a character offset in a transducer's output to the input range that produced it."""
    index = bisect_right(edits, offset, key=itemgetter(0))
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = offset + edit.source_end - edit.end
    return source_offset, source_offset + 1


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _match_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping invalid ones.

    Email addresses are matched outward from the at sign, which keeps runtime linear on any input.
    """
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)
    if not any(map(text.__contains__, "0123456789")):
        return
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        digits = "".join(filter(str.isdigit, match[0]))
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_obfuscated_spans(text: str) -> Iterator[list[Span]]:
    """Yield the spans detected after each layer that changes the text, in source offsets."""
    folded = fold_homoglyphs(text)
    normalized, changed = lower_preserving_offsets(folded), folded != text
    edit_history: list[list[Edit]] = []
    for layer in _DEOBFUSCATION_LAYERS:
        for transducer in layer:
            normalized, edits = transducer(normalized)
            if edits:
                edit_history, changed = [edits, *edit_history], True
        if changed:
            yield [
                _map_span_to_source(span, edit_history)
                for span in _match_identifiers(normalized)
                if _is_plausible(span, normalized)
            ]
        changed = False


def _is_plausible(span: Span, normalized: str) -> bool:
    """Require deobfuscated emails to end in letters, to avoid false positives like "tea @ 3.50"."""
    return span.kind != "email" or normalized[span.end - 2 : span.end].isalpha()


def _map_span_to_source(span: Span, edit_history: list[list[Edit]]) -> Span:
    start, end = span.start, span.end
    for edits in edit_history:
        start = _source_offsets(edits, start)[0]
        end = _source_offsets(edits, end - 1)[1]
    return Span(span.kind, start, end, disguised=True)


def _is_new(span: Span, existing_spans: list[Span], text: str) -> bool:
    """Check whether a span covers PII beyond the sorted existing spans of the same type.

    A complete number is not extended by a word like "one" that happens to follow it.
    """
    index = bisect_left(existing_spans, span.end, key=itemgetter(1))
    if not index or (other := existing_spans[index - 1]).end <= span.start:
        return True
    extra_text = text[span.start : other.start] + text[other.end : span.end]
    return (
        bool(extra_text) if span.kind == "email" else any(map(str.isdigit, extra_text))
    )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by start offset and then in ``PII_TYPES`` order.

    Matches in the raw text are always kept.
    """
    spans = sorted(_match_identifiers(text), key=_span_sort_key)
    for candidates in _find_obfuscated_spans(text):
        spans_by_kind = {
            kind: [span for span in spans if span.kind == kind] for kind in PII_TYPES
        }
        spans += [
            span for span in candidates if _is_new(span, spans_by_kind[span.kind], text)
        ]
        spans.sort(key=_span_sort_key)
    return spans


def _span_sort_key(span: Span) -> tuple[int, int, int]:
    return span.start, PII_TYPES.index(span.kind), span.end


def _redacted(text: str) -> str | None:
    """Return the redacted text, or None if it has no PII, to avoid serializing unchanged text."""
    parts, last_end = [], 0
    for span in find_spans(text):
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:] if parts else None


def find_pii(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Scan each text in full and add an array column of ``Span`` structs.

    IP addresses have four octets up to 255. Card numbers have 14 to 19 digits and pass the Luhn
    check. Phone numbers start with a plus sign and have 10 to 15 digits. Spans may overlap. Null or
    empty texts yield an empty array.

    Preserves all rows, including duplicates, and modifies only the ``into`` column.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return map_texts(docs, text, into, find_spans, return_type)


def redact_pii(docs: DataFrame, text: str = "text", into: str = "text") -> DataFrame:
    """Replace each PII match, including any obfuscation, with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Nulls and texts without PII are unchanged.
    Preserves all rows, including duplicates, and modifies only the ``into`` column.
    """
    redacted_col = unique_column_name(docs, f"{into}_changed")
    redacted_docs = map_texts(docs, text, redacted_col, _redacted, "string")
    return redacted_docs.withColumn(
        into, coalesce(column(redacted_col), column(text))
    ).drop(redacted_col)
