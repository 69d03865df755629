"""Strict parsers for raw strings. Malformed values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column

# Validate before casting, since Spark's casts also accept "NaN", "1.5f", hexadecimal numbers and partial dates.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DEVICE_TIMESTAMP_PATTERN = (
    r"\A *+[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} *+\z"
)
# Matches the contents of a quoted CSV field, where quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def request_coordinate(text: ColumnOrName) -> Column:
    """Parse a finite decimal at the 32-bit precision of request coordinates, then widen it to a double."""
    return _finite_or_null(
        _cast_if_matches(text, DECIMAL_PATTERN, "float").cast("double")
    )


def poi_coordinate(text: ColumnOrName) -> Column:
    """Parse a finite decimal at full 64-bit precision."""
    return _finite_or_null(_cast_if_matches(text, DECIMAL_PATTERN, "double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a base-10 integer that fits in 64 bits."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def device_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss.SSS``, without a time zone."""
    return _cast_if_matches(text, DEVICE_TIMESTAMP_PATTERN, "timestamp_ntz")


def split_csv_line(line: ColumnOrName, trimmed: bool = False) -> Column:
    """Split a CSV line into unquoted fields, stripping surrounding spaces if ``trimmed`` is set.

    An unclosed quote extends to the end of the line. A field with text after its closing quote is not unquoted.
    """

    def maybe_trim(text: Column) -> Column:
        return F.trim(text) if trimmed else text

    def unquote(field: Column) -> Column:
        quoted_pattern = rf'\A"({QUOTED_TEXT_PATTERN})"?\z'
        field = maybe_trim(field)
        unescaped = maybe_trim(
            F.replace(
                F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
            )
        )
        return F.when(
            field.startswith('"') & field.rlike(quoted_pattern), unescaped
        ).otherwise(field)

    line = as_column(line)
    padding = " *+" if trimmed else ""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(f',((?:{padding}"{QUOTED_TEXT_PATTERN})?+[^,]*+)'),
    )
    return F.when(line.contains('"') | trimmed, F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def _finite_or_null(value: Column) -> Column:
    # Modulo infinity preserves finite values and maps infinities to NaN, while evaluating the input only once.
    return F.nanvl(value % math.inf, F.lit(None))
