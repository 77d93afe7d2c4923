"""Strict JSON parsing for cases where Spark's defaults are too permissive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Matches text with no single-quoted strings and no control characters inside strings.
# Both are invalid JSON, but Spark's lenient parser accepts them.
_STRICT_QUOTING_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+\z"""


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or return null unless it is exactly one valid JSON value.

    A field with a mismatched type becomes null without affecting the other fields. If an object
    has duplicate keys, the last value is used.
    """
    # Spark ignores trailing content after the first value. Parsing [text, hash(text)] verifies that
    # all input was consumed, since the text cannot embed its own hash to close the array early.
    checksum = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))

    def extract_value(items: Column) -> Column:
        checksum_matches = try_variant_get(items, "$[1]", "bigint") == checksum
        has_no_extra_items = try_variant_get(items, "$[2]", "variant").isNull()
        value = when(
            checksum_matches & has_no_extra_items,
            try_variant_get(items, "$[0]", data_type),
        )
        # Variants do not support duplicate keys, so fall back to the slower from_json for those.
        return value.when(
            items.isNull() & _is_single_json_value(text), from_json(text, data_type)
        )

    # Bind the result to a lambda variable so the optimizer does not re-parse it for each reference.
    return transform(array(try_parse_json(wrapped_json)), extract_value)[0]


def _is_single_json_value(text: Column) -> Column:
    def count_items(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (
        (count_items("]") == 1)
        & (count_items(",0]") == 2)
        & text.rlike(_STRICT_QUOTING_PATTERN)
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null, even for ``"1"``."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.cast("double"))
