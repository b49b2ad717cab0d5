"""Tests for parsing numbers, timestamps, JSON lines and CSV lines. Malformed data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from cupel.functions.csv_lines import parse_csv_line
from cupel.functions.emails import extract_domain, normalize_email
from cupel.functions.json_lines import json_field_types, parse_json_line
from cupel.functions.parsing import safe_cast, read_text
from cupel.session import create_small_df
from tests.support import at, to_tuples


def evaluate(spark, column_fn, inputs) -> dict:
    df = create_small_df(
        spark, [(text,) for text in inputs], "text string"
    ).repartition(2)
    return dict(
        to_tuples(df.select("text", column_fn(col("text")).alias("value")).toArrow())
    )


VALID_CASES = {
    "int": {" +007 ": 7, "-2147483648": -(2**31)},
    "bigint": {"2147483648": 2**31},
    "double": {" 12.50 ": 12.5, "-.5": -0.5, "7.": 7.0, "1.25E2": 125.0},
    "float": {"0.5": 0.5},
    "timestamp": {
        "2025-01-31": at("2025-01-31"),
        "2025-01-31 08:05:00": at("2025-01-31T08:05"),
        "2025-01-31T08:05:00.25Z": at("2025-01-31T08:05:00.25"),
        "2025-01-31T08:05:00+05:30": at("2025-01-31T02:35"),
    },
}
INVALID_INPUTS = {
    "int": ["12.0", "1e2", "2147483648", "41 yrs", "\t9", "9\n", "٣"],
    "bigint": ["9223372036854775808"],
    "double": ["NaN", "Infinity", "1e999", "12d", "0x1p3", "12,50", "$4", ".", "e5"],
    "float": ["1e39"],
    "timestamp": [
        "2025",
        "2025-1-5",
        "08:05:00",
        "now",
        "2025-02-30",
        "2025-01-31 25:00:00",
    ],
}


@pytest.mark.parametrize("type_name", VALID_CASES)
def test_read_text_accepts_only_standard_formats(spark, type_name):
    expected = VALID_CASES[type_name] | dict.fromkeys(
        [None, "", " ", *INVALID_INPUTS[type_name]]
    )
    assert (
        evaluate(spark, lambda text: read_text(text, type_name), expected) == expected
    )


def test_json_values_preserve_original_formatting(spark):
    expected = {
        '{"b":"x\\u00e9\\n","a":" 1 "}': {"a": " 1 ", "b": "xé\n"},
        '{"a":12.50,"b":-1E+2}': {"a": "12.50", "b": "-1E+2"},
        '{"a": { "a" : [1.0, "}"] } ,"b":true}': {
            "a": '{ "a" : [1.0, "}"] }',
            "b": "true",
        },
        '{"c":{"a":5},"d":"\\"a\\":6","b":null}': {"a": None, "b": None},
        '{"a":1.0,"a":"last","b":"first","b":2.00}': {"a": "last", "b": "2.00"},
        '{"A":"other"}': {"a": None, "b": None},
    }
    assert (
        evaluate(spark, lambda line: parse_json_line(line, ["a", "b"]), expected)
        == expected
    )


def test_json_values_are_preserved_with_deep_nesting_and_escaped_keys(spark):
    nested = "[ " * 100 + '1.0, "]\\"" ' + "]" * 100
    expected = {
        f'{{"c":{nested},"a":12.50,"b":{nested}}}': {"a": "12.50", "b": nested},
        '{"\\u0061":12345678901234567.89,"b":"[x"}': {
            "a": "12345678901234567.89",
            "b": "[x",
        },
    }
    assert (
        evaluate(spark, lambda line: parse_json_line(line, ["a", "b"]), expected)
        == expected
    )


def test_json_line_with_injected_end_marker_is_rejected(spark):
    payload = '{"a":"A"},{"__end_of_line__":""}]} junk'
    assert evaluate(spark, lambda line: parse_json_line(line, ["a"]), [payload]) == {
        payload: None
    }


def test_double_to_bigint_cast_returns_null_on_overflow(spark):
    def cast_via_double(text):
        return safe_cast(read_text(text, "double"), DoubleType(), "long")

    expected = {
        str(2**63): None,
        str(-(2**63)): -(2**63),
        str(2**63 - 1024): 2**63 - 1024,
    }
    assert evaluate(spark, cast_via_double, expected) == expected


def test_long_json_lines_are_not_truncated(spark):
    fields = {f"extra{n}": n for n in range(20_000)} | {"a": 'q"\\' * 50_000}
    line = json.dumps(fields)[:-1] + ',"b":1.50}'
    record = evaluate(spark, lambda text: parse_json_line(text, ["a", "b"]), [line])[
        line
    ]
    assert record == {"a": fields["a"], "b": "1.50"}


def generate_corrupted_lines(lines: list[str], alphabet: str, count: int) -> set[str]:
    rng, samples = random.Random(3), set(lines)
    while len(samples) < count:
        line = rng.choice(lines)
        start = rng.randrange(len(line) + 1)
        end = rng.choice([start, start + 1, len(line)])
        samples.add(
            line[:start]
            + "".join(rng.choices(alphabet, k=rng.randrange(3)))
            + line[end:]
        )
    return samples


def test_json_parsing_matches_stdlib_on_fuzzed_input(spark):
    seed_lines = ['{"a":"x\\"y","b":-1.50}', '{"c":[1,{"d":null}],"a":true,"c":"2"}']
    seed_lines += ['{"a":"1"},{"b":{}}']
    lines = generate_corrupted_lines(seed_lines, "{}[]\",:\\ 0a'\t", 3_000)
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    records = evaluate(spark, lambda line: parse_json_line(line, ["a", "b"]), lines)
    field_types = evaluate(spark, json_field_types, lines)
    for line in lines:
        try:
            fields = json.loads(line).items()
        except (ValueError, AttributeError):
            assert records[line] is None and field_types[line] is None, line
            continue
        actual = sorted(
            (field["field_name"], field["json_type"]) for field in field_types[line]
        )
        assert actual == sorted(
            (k, type_names.get(type(v), "number")) for k, v in fields
        ), line
        for name, text in records[line].items():
            value = dict(fields).get(name)
            assert value == (
                text if isinstance(value, str | None) else json.loads(text)
            ), line


def test_csv_parsing_matches_stdlib_on_fuzzed_input(spark):
    seed_lines = [
        'a,"b,""c""", d ',
        ',"",',
        '#x,\\,"\\"',
        '" a ",é\t,NULL',
        '"""","a""",""""""',
    ]
    lines = generate_corrupted_lines(seed_lines, '",\\ a#', 2_000)
    records = evaluate(spark, lambda line: parse_csv_line(line, ["x", "y", "z"]), lines)
    for line in lines:
        try:
            fields = next(csv.reader(io.StringIO(line), strict=True), [])
        except csv.Error:
            fields = []
        expected = {name: text or None for name, text in zip("xyz", fields)}
        assert records[line] == (expected if len(fields) == 3 else None), line


def test_normalizes_emails_and_extracts_domains(spark):
    variants = ["\tAnn.Lee@Mail.test ", "ann.lee at mail.test", " ann.lee@mail.test"]
    assert set(evaluate(spark, normalize_email, variants).values()) == {
        "ann.lee@mail.test"
    }
    domains = {"a@b@C.test ": "c.test", "nobody": None, None: None}
    assert evaluate(spark, extract_domain, domains) == domains
