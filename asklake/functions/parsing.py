"""Strict parsers for untrusted text that return null on malformed input instead of raising."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = uuid.uuid4().hex


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON text into ``struct<value, whole>``.

    ``whole`` is true if the text is exactly one JSON value, and null otherwise.

    Spark's parser stops after the first value and may return partial results for malformed input.
    To detect this, the text is wrapped in an array inside an object that ends with a random
    sentinel key. With truncated input or extra closing brackets the parser never reaches the
    sentinel, while trailing content adds an extra element or key.
    """

    def validate(wrapper: Column) -> Column:
        values = F.try_element_at(wrapper, F.lit("value"))
        is_valid = (F.map_keys(wrapper) == F.lit(["value", _SENTINEL_KEY])) & (
            F.size(values) == 1
        )
        return F.struct(
            F.get(values, 0).alias("value"), F.when(is_valid, True).alias("whole")
        )

    document = F.concat(F.lit('{"value":['), text, F.lit(f'],"{_SENTINEL_KEY}":[]}}'))
    return bind(
        F.from_json(document, f"map<string, array<{schema}>>", _STRICT_JSON), validate
    )


def json_value(parsed: Column) -> Column:
    """Return the value of a ``parse_json`` result, or null if the input was invalid."""
    return F.when(parsed["whole"], parsed["value"])


def is_null_or_missing(value: Column) -> Column:
    """Return whether a variant is missing (SQL null) or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_text(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def base64_text(encoded: Column) -> Column:
    """Decode standard padded base64 to UTF-8 text, returning null for any other input."""
    is_base64 = encoded.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z") & (
        F.length(encoded) % 4 == 0
    )
    decoded = F.try_to_binary(encoded, F.lit("base64"))
    return F.when(is_base64, F.try_validate_utf8(decoded.cast("string")))
