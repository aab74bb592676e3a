"""Test strict JSON parsing, which never returns partial results. Malformed inputs are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, transform
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from propensity.functions.strict_json import (
    field_name,
    field_type,
    parse_object_fields,
    parse_document,
    parse_object,
)

SCHEMA = StructType().add("n", LongType()).add("x", DoubleType()).add("s", StringType())


def _parse(frame, parse_expr, texts):
    df = frame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(parse_expr).collect()]


@pytest.mark.parametrize(
    ("text", "record"),
    [
        ('{"s": "caf\\u00e9", "x": 4, "n": -1}', (-1, 4.0, "café")),
        (' {"n": null, "N": 3, "unknown": [1]}\r', (None, None, None)),
        ('{"s": ""}', (None, None, "")),
        ('{"s": {"a": [1, true]}}', (None, None, '{"a":[1,true]}')),
        ('{"damaged": "only a field", "value": 1}', (None, None, None)),
    ],
)
def test_parses_well_formed_objects(frame, text, record):
    assert _parse(frame, parse_object("text", SCHEMA), [text]) == [record]


def test_invalid_input_returns_null(frame):
    wrong_type = ['{"n": 1.0}', '{"n": "1"}', '{"n": ""}', '{"n": true}']
    wrong_type += ['{"x": "NaN"}', '{"x": [1]}']
    malformed = [
        "",
        " ",
        "plain",
        '{"n": 1',
        "{'n': 1}",
        '{"n": 1,}',
        '{"x": NaN}',
        '{"s": "a\tb"}',
    ]
    not_single_object = [
        "null",
        "7",
        '[{"n": 1}]',
        '{"n": 1}{"n": 2}',
        '{"n": 1}, {"n": 2}',
        None,
    ]
    trailing = [
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}]',
        '{"n": 1},',
        '{"n": 1}, "value": {"n": 2}',
    ]
    trailing += [
        '{"n": 1}], "x": [{"n": 2}',
        '{"n": 1}]}}',
        '{"n": 1}]}, "fields": {"x": [{"n": 2}',
    ]
    overflow = ['{"n": 99999999999999999999}']
    texts = wrong_type + malformed + not_single_object + trailing + overflow
    parsed = dict(zip(texts, _parse(frame, parse_object("text", SCHEMA), texts)))
    assert parsed == dict.fromkeys(texts)


def test_string_fields_preserve_number_formatting(frame):
    values = ["4.50", "1e2", "-0", "1e999", "12345678901234567890.123456789", "9" * 29]
    values += ['[1.10,"2.50",{"a":-3E+2,"b":true}]']
    texts = [
        f'{{"other": "a\\" 1.0 -", "s": {value}, "x": 2.50, "n": 3}}'
        for value in values
    ]
    texts += [
        '{"s": "4.50", "x": 2.5, "n": 3}',
        '{"s": "[\\"1.0\\"", "x": 2.5, "n": 3}',
    ]
    expected = [(3, 2.5, value) for value in [*values, "4.50", '["1.0"']]
    assert _parse(frame, parse_object("text", SCHEMA), texts) == expected
    assert _parse(frame, parse_document("text", SCHEMA), [f"[{','.join(texts)}]"]) == [
        expected
    ]


def test_allow_nan_accepts_nan_values(frame):
    parse_expr = parse_object("text", SCHEMA, allow_nan=True)
    records = _parse(frame, parse_expr, ['{"x": NaN}', '{"x": "NaN"}'])
    assert all(math.isnan(record.x) for record in records)


def test_dotted_field_name_is_not_treated_as_nested_path(frame):
    parse_expr = parse_object("text", SCHEMA, {"s": "a.b"})["s"]
    assert _parse(frame, parse_expr, ['{"a.b": "flat"}', '{"a": {"b": "nested"}}']) == [
        "flat",
        None,
    ]


def test_parse_document_never_returns_partial_results(frame):
    expected = {
        '\n[\n {"n": 1},\n {"n": 2}\n]\n': [1, 2],
        '{\n "n": 1\n}': [1],
        "[]": [],
        "": None,
        '[{"n": 1}, {"n"': None,
        '[{"n": 1}, {"n": 2.5}]': None,
        '[{"n": 1}, null]': None,
        '[[{"n": 1}]]': None,
        '{"n": 1}, {"n": 2}': None,
        '{"n": 1}\n{"n": 2}': None,
        '[{"n": 1}][{"n": 2}]': None,
    }
    parsed = _parse(frame, parse_document("text", SCHEMA)["n"], expected)
    assert dict(zip(expected, parsed)) == expected


def _infer_field_types(frame, texts):
    types_expr = transform(
        parse_object_fields("text"), lambda f: struct(field_name(f), field_type(f))
    )
    return [
        None if fields is None else dict(fields)
        for fields in _parse(frame, types_expr, texts)
    ]


def test_infers_field_types_from_literal_syntax(frame):
    text = '{"a": 1, "b": 1.0, "c": 1e2, "d": "1", "e": 1e999, "f": "x", "f": 3, "": "true"}'
    types = {"a": "bigint", "b": "double", "c": "double", "d": "string", "e": "double"}
    assert _infer_field_types(frame, [text, "[1]"]) == [
        types | {"f": "bigint", "": "string"},
        None,
    ]


def test_type_inference_handles_very_long_strings(frame):
    assert _infer_field_types(frame, [json.dumps({"a": 'x"\\' * 200_000})]) == [
        {"a": "string"}
    ]


_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=5,
)
_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    list: "array",
    dict: "struct",
}


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.dictionaries(st.text(), _VALUES, max_size=5), max_size=10),
    st.booleans(),
)
def test_inferred_field_types_match_python_types(frame, records, ensure_ascii):
    texts = [json.dumps(record, ensure_ascii=ensure_ascii) for record in records]
    expected = [
        {name: _TYPES.get(type(value)) for name, value in r.items()} for r in records
    ]
    assert _infer_field_types(frame, texts) == expected
