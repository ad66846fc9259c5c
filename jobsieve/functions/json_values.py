"""Parse loosely typed JSON into Spark variants, preserving the original number formatting.

The backend sends ids and zip codes as either strings or numbers. Parsing a number would lose its
formatting, so `parse_json_lossless` first converts each one to a tagged string. The other functions
in this module strip the tag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Two Unicode noncharacters, which are reserved for internal uses such as this.
_NUMBER_TAG = chr(0xFDD0) + chr(0xFDD1)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?!\s*:)'
_TAGGED_ZERO = rf'"{_NUMBER_TAG}-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?"'


def parse_json_lossless(text: Column) -> Column:
    """Parse a complete, valid JSON document into a variant; return null for any other input."""
    tagged = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    # The parser ignores content after the first value, so require it to reach a trailing sentinel.
    wrapped = try_parse_json(concat(lit("[["), tagged, lit(f',"{_NUMBER_TAG}"]]')))
    values = transform(
        elements(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _NUMBER_TAG, _at(pair, "$[0]")
        ),
    )
    return get(values, 0)


def _at(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def member(value: Column, path: str) -> Column:
    """Return the field at a dotted path, or null if it is missing."""
    return _at(value, f"$.{path}")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return try_variant_get(value, "$", "map<string,variant>").isNotNull()


def is_false_or_zero(value: Column) -> Column:
    """Return whether the value is ``false`` or the number 0."""
    return coalesce(to_json(value).rlike(rf"\A(?:false|{_TAGGED_ZERO})\z"), lit(False))


def get_first_non_empty_field(record: Column, *paths: str) -> Column:
    """Return the first field that is not missing, null, an empty string or array, or numeric 0."""
    fields = array(*(member(record, path) for path in paths))
    non_empty = F.filter(
        fields, lambda v: ~to_json(v).rlike(rf'\A(?:null|""|\[]|{_TAGGED_ZERO})\z')
    )
    return get(non_empty, 0)


def as_text(value: Column) -> Column:
    """Return a string's content or a number's original text; JSON null becomes SQL null."""
    return replace(try_variant_get(value, "$", "string"), lit(_NUMBER_TAG))


def as_string_array(value: Column) -> Column:
    """Return the non-null elements of a JSON array as strings, or null for any other value."""
    return array_compact(transform(elements(value), as_text))


def as_json(value: Column) -> Column:
    """Serialize the value to JSON, preserving the original number formatting."""
    return regexp_replace(to_json(value), f'"{_NUMBER_TAG}([^"]+)"', "$1")
