"""Strict parsing of newline-delimited JSON objects.

``from_json`` alone is too permissive for a dirty feed: it accepts text after the closing brace, and
it cannot distinguish ``"3"`` from ``3``. Each line is therefore preprocessed. Every JSON string is
prefixed with a space as a marker, and the line is wrapped in an array followed by a sentinel, which
parses as the second and last element only if the line is exactly one JSON value.

Each field is returned as a *token*: the value's text, prefixed with the marker if it was a string, or
null if the field is null or missing. The ``as_*`` functions convert tokens to typed values and return
null on a type mismatch.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tillworks.functions.columns import ColumnLike, as_column
from tillworks.functions.dates import parse_day

_STRING_MARKER = " "
_STRING_BODY = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
# Every input key gets the string marker, so none can collide with the sentinel.
_SENTINEL_KEY = "end"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Spark keeps parsing after some errors inside a value and reports them only in the corrupt record column.
    "columnNameOfCorruptRecord": "damaged",
}


def is_blank(line: ColumnLike) -> Column:
    """Check whether a line is empty or only spaces and tabs, allowing a trailing carriage return."""
    line = as_column(line)
    return ~line.startswith("{") & line.rlike(r"^[ \t]*+\r?\z")


def tokenize(line: ColumnLike, names: Iterable[str] | None = None) -> Column:
    """Tokenize the named top-level fields (all by default). Pass the result to :func:`parse_json_object`."""
    line = as_column(line)
    # A marker after a closing quote is just whitespace, so only escaped quotes need the slower regex.
    marked = when(
        line.contains("\\"),
        regexp_replace(line, f'"{_STRING_BODY}', f'"{_STRING_MARKER}$1'),
    ).otherwise(replace(line, lit('"'), lit(f'"{_STRING_MARKER}')))
    if names is None:
        element_type = MapType(StringType(), StringType())
    else:
        element_type = StructType(
            [
                StructField(key, StringType())
                for key in (_SENTINEL_KEY, *(_STRING_MARKER + name for name in names))
            ]
        )
    wrapped = concat(lit('{"values":['), marked, lit(f',{{"{_SENTINEL_KEY}":""}}]}}'))
    schema = (
        StructType().add("values", ArrayType(element_type)).add("damaged", StringType())
    )
    return from_json(wrapped, schema, _PARSER_OPTIONS)


def parse_json_object(tokenized: Column) -> Column:
    """Return a line's tokens keyed by field, or null unless the line is exactly one JSON object."""
    values = tokenized["values"]
    is_valid = (
        tokenized["damaged"].isNull()
        & (size(values) == 2)
        & get(values, 1)[_SENTINEL_KEY].isNotNull()
    )
    return when(is_valid, get(values, 0))


def get_field_token(tokens: Column, name: str) -> Column:
    """Return a field's token from the result of :func:`parse_json_object`."""
    return tokens[_STRING_MARKER + name]


def json_type(token: Column) -> Column:
    """Return the JSON type of a token. A number with a fraction or an exponent is a float, even 20.0."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        # The parser serializes every float with a decimal point, or as Infinity on overflow.
        .when(token.contains(".") | token.contains("Infinity"), "float")
        .otherwise("integer")
    )


def as_string(token: Column) -> Column:
    """Extract the value of a JSON string."""
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))


def as_identifier(token: Column) -> Column:
    """Extract the value of a non-empty JSON string."""
    return when(token != _STRING_MARKER, as_string(token))


def as_text(token: Column) -> Column:
    """Convert any JSON value to a string, so that ``3`` and ``"3"`` are the same id."""
    nested_json = regexp_replace(token, f'"{_STRING_MARKER}{_STRING_BODY}', '"$1')
    return as_string(token).when(token.contains('"'), nested_json).otherwise(token)


def as_number(token: Column) -> Column:
    """Cast an unquoted JSON number to a double."""
    return _non_string_token(token).try_cast("double")


def as_int(token: Column) -> Column:
    """Cast an unquoted JSON integer to a 32-bit int, returning null on overflow."""
    return _non_string_token(token).try_cast("int")


def as_tinyint(token: Column) -> Column:
    """Cast an unquoted JSON integer to a tinyint, returning null outside -128 to 127."""
    return _non_string_token(token).try_cast("tinyint")


def as_key(token: Column) -> Column:
    """Cast a JSON integer or a string of ASCII digits to a bigint, returning null on overflow."""
    return (
        _non_string_token(token)
        .when(token.rlike(rf"^{_STRING_MARKER}[0-9]++\z"), as_string(token))
        .try_cast("bigint")
    )


def as_day(token: Column) -> Column:
    """Parse a JSON string as a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return parse_day(as_string(token))


def as_midnight(token: Column) -> Column:
    """Return the date from :func:`as_day` as a ``timestamp_ntz`` at midnight."""
    return as_day(token).cast("timestamp_ntz")


def _non_string_token(token: Column) -> Column:
    return when(~token.startswith(_STRING_MARKER), token)
