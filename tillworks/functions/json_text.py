"""Strict JSON parsing and lossless JSON serialization using Spark's built-in functions.

`from_json` alone is too permissive and loses precision. It ignores trailing content after the first
value, and it converts numbers to doubles when reading them as strings. Both problems are worked
around with a random sentinel that the input cannot predict.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_NUMBER_SENTINEL = uuid.uuid4().hex

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER = r"-?(?:0|[1-9][0-9]{0,18}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Captures the text before the next number that could change when converted to a double, then the
# number itself, unless it is used as an object key.
_NEXT_UNSAFE_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_SMALL_INTEGER})*+)({_NUMBER})(?!{_SPACE}:)'
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def serialize_json(record: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields and microseconds."""
    return F.to_json(record, _WRITE_OPTIONS)


def read_record(text: Column, schema_ddl: str) -> Column:
    """Parse text that is exactly one well-formed JSON object; return null for anything else.

    The schema's fields must be integers or strings. A mistyped integer becomes null without
    affecting other fields, and a non-string value in a string field is returned as JSON text.
    """
    return _evaluate_once(
        _validate_and_normalize(text), lambda validated: _record(validated, schema_ddl)
    )


def array_length(text: Column, field: str) -> Column:
    """Return the length of the JSON array in `field`, or null if there is no such array."""
    return F.array_size(_get_tagged_elements(text, field))


def array_elements(text: Column, field: str) -> Column:
    """Return each element of the array in `field` as JSON text, or null if there is no such array.

    Numbers are preserved exactly. Whitespace and escape sequences may change.
    """

    def serialize_element(tagged: Column) -> Column:
        element = _untag_strings(tagged)
        quoted = F.btrim(F.to_json(F.array(F.substr(element, F.lit(2)))), F.lit("[]"))
        return F.when(tagged.startswith(" "), quoted).otherwise(
            F.coalesce(element, F.lit("null"))
        )

    return F.transform(
        _get_tagged_elements(text, field),
        lambda tagged: _unwrap_numbers(serialize_element(tagged)),
    )


def array_records(text: Column, field: str, schema_ddl: str) -> Column:
    """Parse each element of the array in `field` like `read_record`, without revalidating it."""
    return F.transform(
        _get_tagged_elements(text, field),
        lambda tagged: _record(_untag_strings(tagged), schema_ddl),
    )


def field_types(text: Column) -> Column:
    """Return a JSON object's top-level fields as (field_name, json_type), or null for non-objects.

    The types are null, boolean, string, array, object, int (fits in 32 bits) and number. For
    duplicate keys, only the last value is used.
    """

    def describe_field(entry: Column) -> Column:
        name = F.substr(_untag_strings(entry["key"]), F.lit(2))
        return F.struct(
            name.alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    tagged = F.from_json(
        _tag_strings(_validate_and_normalize(text)),
        "MAP<STRING, STRING>",
        _READ_OPTIONS,
    )
    return _evaluate_once(
        F.transform(F.map_entries(tagged), describe_field), _deduplicate_fields
    )


def get_field_types(text: Column, names: Sequence[str]) -> Column:
    """Return the JSON types of the named fields, in order. Missing fields have type 'null'."""
    schema = ", ".join(f"` {name}` STRING" for name in names)
    tagged = F.from_json(_tag_strings(text), schema, _READ_OPTIONS)
    return _evaluate_once(
        tagged,
        lambda record: F.array(
            *[_infer_json_type(record[f" {name}"]) for name in names]
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _validate_and_normalize(text: Column) -> Column:
    """Return a well-formed object as compact JSON, or null for any other input.

    Numbers that could change as doubles are wrapped in sentinel-delimited strings. To detect
    trailing content, the text is parsed in an array followed by the sentinel: it is a single
    complete value only if the sentinel is the second element.
    """
    wrapped = F.regexp_replace(
        text, _NEXT_UNSAFE_NUMBER, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    array_json = F.concat(F.lit("["), wrapped, F.lit(f',"{_NUMBER_SENTINEL}"]'))
    is_object = text.rlike(rf"\A{_SPACE}\{{")
    parsed = F.when(is_object, F.from_json(array_json, "ARRAY<STRING>", _READ_OPTIONS))
    return _evaluate_once(
        parsed, lambda arr: F.when(F.get(arr, 1) == _NUMBER_SENTINEL, F.get(arr, 0))
    )


def _unwrap_numbers(text: Column) -> Column:
    """Restore sentinel-wrapped numbers to numeric literals, whether or not they are still quoted."""
    for delimiter in (f'"{_NUMBER_SENTINEL}', f'{_NUMBER_SENTINEL}"', _NUMBER_SENTINEL):
        text = F.replace(text, F.lit(delimiter))
    return text


def _record(validated: Column, schema_ddl: str) -> Column:
    schema = StructType.fromDDL(schema_ddl)
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def unwrap_string_fields(record: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, _unwrap_numbers(record[name])),
            string_fields,
            record,
        )

    parsed = F.when(
        validated.startswith("{"), F.from_json(validated, schema, _READ_OPTIONS)
    )
    return _evaluate_once(parsed, unwrap_string_fields)


def _get_tagged_elements(text: Column, field: str) -> Column:
    tagged = F.from_json(
        _tag_strings(_validate_and_normalize(text)),
        f"` {field}` ARRAY<STRING>",
        _READ_OPTIONS,
    )
    return tagged[f" {field}"]


def _tag_strings(text: Column) -> Column:
    """Insert a space after every quote to tag all strings and keys with a leading space.

    When parsed as STRING, both 7 and "7" yield 7. After tagging, only JSON strings start with
    a space. A space after a closing quote is insignificant whitespace, which the parser ignores.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _untag_strings(text: Column) -> Column:
    return F.replace(text, F.lit('" '), F.lit('"'))


def _infer_json_type(tagged: Column) -> Column:
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(f" {_NUMBER_SENTINEL}"), "number")
        .when(tagged.startswith(" "), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .when(tagged.rlike(r"\A-?[0-9]+\z") & tagged.try_cast("int").isNotNull(), "int")
        .otherwise("number")
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field_name"]
    n_fields = F.size(fields)
    last_occurrences = F.filter(
        fields,
        lambda field, index: F.array_position(F.reverse(names), field["field_name"])
        == n_fields - index,
    )
    return F.when(F.size(F.array_distinct(names)) == n_fields, fields).otherwise(
        last_occurrences
    )
