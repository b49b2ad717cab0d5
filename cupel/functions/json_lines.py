"""Strict JSON Lines parsing: a line is valid only if it is exactly one complete JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    btrim,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    ifnull,
    lit,
    map_entries,
    md5,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# from_json stops after the first value and ignores trailing content, such as a second record. To
# detect this, each line is wrapped in an array that must end with a sentinel object with this key.
# The sentinel value is the hash of the line, so the line itself cannot spoof it.
_END_SENTINEL = "__end_of_line__"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^":]++|:(?!\s*+[-\d]))*+:\s*+)({_NUMBER})'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'


def _quote_numbers(line: Column) -> Column:
    """Convert numeric field values to JSON strings. A malformed line stays malformed."""
    quoted = regexp_replace(line, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return when(line.rlike(r'"\s*+:\s*+[-\d]'), quoted).otherwise(line)


def _quote_nested_values(line: Column) -> Column:
    """Convert arrays and objects inside a valid JSON object to strings by tracking nesting depth."""

    def track_boundaries(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        is_boundary = 2 * acc["depth"] + depth_delta == 3
        updated_boundaries = array_append(
            acc["cuts"], acc["place"] + (depth_delta < 0).cast("int")
        )
        return struct(
            (acc["place"] + 1).alias("place"),
            (acc["depth"] + depth_delta).alias("depth"),
            when(is_boundary, updated_boundaries).otherwise(acc["cuts"]).alias("cuts"),
        )

    def join_segments(tokens: Column, boundaries: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = ifnull(get(boundaries, index + 1), size(tokens) + 1)
            text = array_join(F.slice(tokens, start, end - start), "")
            quoted = btrim(to_json(array(text)), lit("[]"))
            return when(index % 2 == 1, quoted).otherwise(text)

        return array_join(transform(boundaries, render_segment), "")

    def rewrite_tokens(tokens: Column) -> Column:
        initial_state = expr(
            "CAST((1, 0, array(1)) AS struct<place: int, depth: int, cuts: array<int>>)"
        )
        return aggregate(
            tokens,
            initial_state,
            track_boundaries,
            lambda acc: join_segments(tokens, acc["cuts"]),
        )

    return _evaluate_once(
        regexp_extract_all(line, lit(_BRACKET_OR_CONTENT), 0), rewrite_tokens
    )


def _parse_single_object(
    line: Column, schema: StructType | MapType, raw_line: Column
) -> Column:
    """Parse a line derived from ``raw_line``, returning null unless it is exactly one object."""
    sentinel_suffix = (lit(f',{{"{_END_SENTINEL}":"'), md5(raw_line), lit('"}]}'))
    wrapped = concat(lit('{"values":['), line, *sentinel_suffix)
    # Spark keeps parsing after some errors, which only the corrupt record column reveals.
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("error", StringType())
    )

    def extract_single_object(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_object = (size(values) == 2) & (
            get(values, 1)[_END_SENTINEL] == md5(raw_line)
        )
        return when(parsed["error"].isNull() & is_single_object, get(values, 0))

    return _evaluate_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_single_object
    )


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once even if referenced repeatedly."""
    return transform(array(value), func)[0]


def parse_json_line(line: Column, fields: list[str]) -> Column:
    """Parse ``fields`` into a struct of strings, or return null if the line is not one JSON object.

    Strings are decoded. Other values are preserved verbatim, so ``12.50`` does not become ``12.5``.
    A line is parsed a second time only if a requested field contains an array or an object.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in [*fields, _END_SENTINEL]]
    )

    def parse(text: Column) -> Column:
        return _parse_single_object(_quote_numbers(text), schema, line)

    def reparse_if_nested(record: Column) -> Column:
        first_chars = concat_ws("", *(substring(record[name], 1, 1) for name in fields))
        has_nested = first_chars.contains("[") | first_chars.contains("{")
        return when(
            has_nested, _evaluate_once(_quote_nested_values(line), parse)
        ).otherwise(record)

    def select_fields(record: Column) -> Column:
        return when(
            record.isNotNull(), struct(*(record[name].alias(name) for name in fields))
        )

    return _evaluate_once(_evaluate_once(parse(line), reparse_if_nested), select_fields)


def json_field_types(line: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level field, or null if malformed.

    Duplicate keys are reported once, using the last value.
    """
    # Prefix every string with "s" to distinguish "12" from 12 once both are parsed as strings.
    tagged = regexp_replace(line, r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    field_map = _parse_single_object(tagged, MapType(StringType(), StringType()), line)

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )

    return transform(
        _evaluate_once(reverse(map_entries(field_map)), deduplicate_by_key),
        describe_field,
    )
