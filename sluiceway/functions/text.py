"""Format values, bytes and records as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    struct,
    to_json,
    try_validate_utf8,
)
from pyspark.sql.types import BinaryType, StructField, StructType

NULL_TEXT = "null"

# Escape sequences for characters that would corrupt a TSV line.
_ESCAPES = {"\\": r"\x5c", "\n": r"\x0a", "\r": r"\x0d", "\t": r"\x09"}


def as_text(value: Column) -> Column:
    """Cast a value to string, rendering integers in plain decimal and nulls as ``"null"``."""
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. Unlike ``concat``, render nulls as ``"null"``."""
    return concat(
        *(lit(part) if isinstance(part, str) else as_text(part) for part in parts)
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD. Never fails."""
    return make_valid_utf8(data.cast("string"))


def decode_utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    return is_valid_utf8(data.cast("string"))


def render_plain(schema: StructType) -> Column:
    """Render the schema's columns as unquoted comma-separated values, decoding binary as UTF-8."""
    return concat_ws(",", *(as_text(_decode_if_binary(field)) for field in schema))


def render_json(schema: StructType) -> Column:
    """Render the columns as a single-line JSON object, keeping nulls and decoding binary as UTF-8."""
    record = struct(*(_decode_if_binary(field).alias(field.name) for field in schema))
    return to_json(record, {"ignoreNullFields": "false"})


def escape_field(text: Column, *, keep_tabs: bool = False) -> Column:
    """Escape text for use as a TSV field. ``keep_tabs`` is safe for the last field of a line."""
    for character, escape in _ESCAPES.items():
        if not (keep_tabs and character == "\t"):
            text = replace(text, lit(character), lit(escape))
    return text


def unescape_field(text: Column) -> Column:
    """Undo :func:`escape_field`."""
    for character, escape in reversed(_ESCAPES.items()):
        text = replace(text, lit(escape), lit(character))
    return text


def _decode_if_binary(field: StructField) -> Column:
    value = col(field.name)
    return decode_utf8(value) if field.dataType == BinaryType() else value
