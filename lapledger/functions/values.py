"""Column helpers shared by reports, fact tables and analyses."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    expr,
    from_json,
    isnotnull,
    lit,
    month,
    when,
    year,
    zeroifnull,
)


def date_key(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def millis_to_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds without rounding."""
    return milliseconds / 1000.0


def percentage(numerator: str, denominator: str) -> Column:
    """Return one column as a percentage of another, without rounding."""
    return col(numerator) * 100.0 / col(denominator)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, treating nulls as zero."""
    return zeroifnull(F.sum(column))


def zero_if_null(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls with zero. Unlike ``fillna``, it preserves NaN."""
    return {column: zeroifnull(column) for column in columns}


def concat_non_null(*columns: Column | str) -> Column:
    """Concatenate the non-null strings with semicolons, or return null if there are none."""
    return when(isnotnull(coalesce(*columns, lit(None))), concat_ws("; ", *columns))


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single typed literal from a list or dict. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def packed_sort_key(major: str, minor: str) -> Column:
    """Pack two 32-bit columns into an order-preserving bigint. A struct would prevent hash aggregation."""
    return expr(f"shiftleft(bigint({major}), 32) + ({minor} + 2147483648L)")
