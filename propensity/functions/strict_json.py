"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ignores content after the first value and returns
partial results for a record with type mismatches. These functions return null in each case, so a
corrupt record is never mistaken for a sparse one.
"""

from __future__ import annotations

import operator
import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    exists,
    forall,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from propensity.functions.names import as_column, let

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
_ANY_OBJECT = MapType(StringType(), StringType())

# A random token, so that input data cannot collide with the markers inserted here.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"

# Matches the next number outside a string literal, along with the text preceding it.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|-(?!\d)|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches the start of a string field that Spark reserialized from a number, array or object.
_RESERIALIZED_PATTERN = r'\A(?:[\[{]|0\z|"-?Infinity"\z|-?\d+\.\d+(?:E-?\d+)?\z)'
_MAX_DOUBLE_LENGTH = 32


def _parse_value(text: Column, data_type: DataType, allow_nan: bool = False) -> Column:
    """Parse `text` as exactly one JSON value of `data_type`, or return null.

    The text is parsed once, wrapped in an array followed by a sentinel field. Trailing content is
    detected because it lengthens the array, adds a field or stops the parser before the sentinel.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan),
        "columnNameOfCorruptRecord": "damaged",
    }
    wrapped = concat(
        lit(f'{{"fields":{{"{_NUMBER_MARKER}":['),
        text,
        lit(f'],"{_NUMBER_MARKER}.":[]}}}}'),
    )
    fields = MapType(StringType(), ArrayType(data_type))
    envelope_schema = StructType().add("fields", fields).add("damaged", StringType())

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["fields"][_NUMBER_MARKER]
        has_expected_keys = map_keys(parsed["fields"]) == lit(
            [_NUMBER_MARKER, f"{_NUMBER_MARKER}."]
        )
        return when(
            parsed["damaged"].isNull() & has_expected_keys & (size(values) == 1),
            values[0],
        )

    return let(from_json(wrapped, envelope_schema, options), extract_single_value)


def _parse_values(text: Column, data_type: DataType, allow_nan: bool = False) -> Column:
    """Parse `text` as an array of non-null `data_type` values, wrapping a single value."""
    parsed_array = _parse_value(text, ArrayType(data_type), allow_nan)
    singleton_array = array(_parse_value(text, data_type, allow_nan))
    values = when(text.rlike(r"\A\s*\["), parsed_array).otherwise(singleton_array)
    return let(values, lambda items: when(forall(items, isnotnull), items))


class _NumberLiteralPreserver:
    """Preserve number literals in string fields, which Spark round-trips through a double.

    That turns 4.50 into 4.5, so the few records that look affected are reparsed with all their
    numbers quoted and marked.
    """

    def __init__(self, record_schema: StructType):
        self._record = record_schema
        self.schema = StructType(
            [field for field in record_schema if field.dataType == StringType()]
        )

    @staticmethod
    def quoted(text: Column) -> Column:
        return regexp_replace(
            text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        )

    def is_doubtful(self, record: Column) -> Column:
        prefixes = [
            record[name].substr(1, _MAX_DOUBLE_LENGTH) for name in self.schema.names
        ]
        return reduce(
            operator.or_,
            [prefix.rlike(_RESERIALIZED_PATTERN) for prefix in prefixes],
            lit(False),
        )

    def restored(self, record: Column, quoted_record: Column) -> Column:
        restored_fields = {
            name: regexp_replace(
                quoted_record[name],
                f'"?{_NUMBER_MARKER}([^"]+){_NUMBER_MARKER}"?',
                "$1",
            )
            for name in self.schema.names
        }
        return struct(
            *[
                restored_fields.get(name, record[name]).alias(name)
                for name in self._record.names
            ]
        )


def _with_json_field_names(
    schema: StructType, field_names: Mapping[str, str] | None
) -> StructType:
    names = field_names or {}
    return StructType(
        [StructField(names.get(f.name, f.name), f.dataType) for f in schema]
    )


def parse_object(
    text: Column | str,
    schema: StructType,
    field_names: Mapping[str, str] | None = None,
    allow_nan: bool = False,
) -> Column:
    """Parse exactly one JSON object conforming to `schema` into a struct, or return null.

    A numeric field must be absent, null or a number of its type; integers are also valid doubles.
    A non-string value in a string field becomes its JSON text, with number literals preserved.
    Unknown fields are ignored. `field_names` maps a column to its JSON field where the two differ.
    `allow_nan` accepts NaN and Infinity, which some writers emit although they are not valid JSON.
    """
    text, json_schema = as_column(text), _with_json_field_names(schema, field_names)
    preserver = _NumberLiteralPreserver(json_schema)

    def restore_number_literals(parsed: Column) -> Column:
        reparsed = _parse_value(preserver.quoted(text), preserver.schema, allow_nan)
        restored = let(
            reparsed, lambda quoted_record: preserver.restored(parsed, quoted_record)
        )
        return when(preserver.is_doubtful(parsed), restored).otherwise(parsed)

    return let(
        _parse_value(text, json_schema, allow_nan), restore_number_literals
    ).cast(schema)


def parse_document(
    text: Column | str,
    schema: StructType,
    field_names: Mapping[str, str] | None = None,
    allow_nan: bool = False,
) -> Column:
    """Parse a JSON object or array of objects into an array of structs, or return null.

    Every object must satisfy the rules of `parse_object`.
    """
    text, json_schema = as_column(text), _with_json_field_names(schema, field_names)
    preserver = _NumberLiteralPreserver(json_schema)

    def restore_number_literals(parsed: Column) -> Column:
        reparsed = _parse_values(preserver.quoted(text), preserver.schema, allow_nan)
        restored = zip_with(parsed, reparsed, preserver.restored)
        return when(exists(parsed, preserver.is_doubtful), restored).otherwise(parsed)

    return let(
        _parse_values(text, json_schema, allow_nan), restore_number_literals
    ).cast(ArrayType(schema))


def parse_object_fields(text: Column | str) -> Column:
    """Parse exactly one JSON object into an array of its top-level fields, or return null.

    Read an element with `field_name`, `field_type` and `field_text`. For duplicate field names,
    the last occurrence is kept.
    """
    return _deduplicate_fields(_parse_value(_tag_string_literals(text), _ANY_OBJECT))


def parse_document_fields(text: Column | str) -> Column:
    """Parse a JSON object or array of objects into one field array per object, or return null.

    See `parse_object_fields` for the format of each field array.
    """
    return transform(
        _parse_values(_tag_string_literals(text), _ANY_OBJECT), _deduplicate_fields
    )


def _tag_string_literals(text: Column | str) -> Column:
    """Tag each string literal to distinguish "12" from 12 once parsed into a map of strings."""
    return regexp_replace(as_column(text), _STRING_LITERAL, f'"{_STRING_TAG}$1"')


def _deduplicate_fields(fields: Column) -> Column:
    def keep_first_per_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(array_distinct(keys) == keys, entries).otherwise(deduplicated)

    return let(reverse(map_entries(fields)), keep_first_per_key)


def field_name(field: Column) -> Column:
    """Return the name of a field from `parse_object_fields`."""
    return substr(field["key"], lit(len(_STRING_TAG) + 1))


def field_text(field: Column) -> Column:
    """Return the value of a field from `parse_object_fields`, with non-strings as JSON text."""
    value = field["value"]
    tagged_literal = _STRING_LITERAL.replace('"', f'"{_STRING_TAG}', 1)
    untagged = substr(value, lit(len(_STRING_TAG) + 1))
    json_text = regexp_replace(value, tagged_literal, '"$1"')
    return when(value.startswith(_STRING_TAG), untagged).otherwise(json_text)


def field_type(field: Column) -> Column:
    """Infer the type of a field from `parse_object_fields`, or return null for a null value.

    The type is ``bigint`` for a number written without a fraction or exponent, ``double`` for any
    other number, and otherwise ``string``, ``boolean``, ``struct`` or ``array``.
    """
    value = field["value"]
    return (
        when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )
