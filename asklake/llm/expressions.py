"""Helpers for operators that analyse an entire text in a single column expression."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested list or dictionary to a single literal of SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def regex_char_class(characters: Iterable[str], negated: bool = False) -> str:
    """Build a regex character class that enumerates the given ASCII characters.

    Java matches an enumerated class with one table lookup. Ranges can be twenty times slower.
    """
    return (
        "["
        + "^" * negated
        + "".join(rf"\x{ord(char):02X}" for char in characters)
        + "]"
    )


def find_indices(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the array elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(predicate(value), i))
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with doubling strides to avoid an array copy per element."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.ifnull(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        strides = F.transform(steps, lambda step: F.pow(F.lit(2), step).cast("int"))
        return F.aggregate(strides, values, add_shifted)

    return bind(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for each leftmost non-overlapping regex match.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            prefix_sums(lengths),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct to ``df``, replacing columns with the same names."""
    return flatten_row_and_result(
        df.select(F.struct("*").alias("row"), result.alias("result"))
    )


def flatten_row_and_result(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs. ``result`` takes precedence on name conflicts."""
    fields = {
        name.lower(): F.col(struct_col)[name].alias(name)
        for struct_col in ("row", "result")
        for name in df.schema[struct_col].dataType.names
    }
    return df.select(*fields.values())
