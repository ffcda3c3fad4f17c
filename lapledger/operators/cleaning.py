"""Projections that convert raw columns to the operational schema. None of them adds, removes or reorders rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    try_to_date,
    when,
)

from lapledger.functions.parsing import (
    is_missing,
    is_unparseable,
    iso_date,
    quote_identifier,
    parse_as,
    whole_number,
)
from lapledger.schemas import DATE_COLUMNS, DROPPED_COLUMNS, INTEGER_COLUMNS, TableSpec


def text_columns(df: DataFrame) -> list[str]:
    return [column for column, data_type in df.dtypes if data_type == "string"]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"expected the columns {missing_columns} among {df.columns}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise if one is missing, as that signals schema drift in the export."""
    require_columns(df, columns)
    return df.drop(*columns)


def clean(df: DataFrame, table_name: str) -> DataFrame:
    """Drop the columns of the named raw table that are not used downstream."""
    return (
        drop_columns(df, DROPPED_COLUMNS[table_name])
        if table_name in DROPPED_COLUMNS
        else df
    )


def coerce_dates(df: DataFrame, fallback_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the ``date`` and ``dob`` string columns as dates. Unparseable values become null.

    ISO dates are always accepted. Other formats are never inferred: pass them as Spark datetime patterns.
    """
    return df.withColumns(
        {
            column: coalesce(
                iso_date(column),
                *(try_to_date(column, pattern) for pattern in fallback_formats),
            )
            for column in text_columns(df)
            if column in DATE_COLUMNS
        }
    )


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Parse the integer columns that arrive as strings. Unparseable values become null."""
    return df.withColumns(
        {
            column: whole_number(column)
            for column in text_columns(df)
            if column in INTEGER_COLUMNS
        }
    )


def coerce(df: DataFrame) -> DataFrame:
    """Coerce dates and numbers by column name. Columns that are already typed are unchanged."""
    return coerce_numerics(coerce_dates(df))


def sentinel_cast(column: str, data_type: str, strict: bool = False) -> Column:
    """Cast a string column that uses ``\\N`` as its null sentinel. Bad values become null, or raise if ``strict``."""
    parsed = parse_as(column, data_type)
    if not strict:
        return parsed
    error_message = concat(
        lit(f"{column} holds a value that is not of type {data_type}: "),
        quote_identifier(column),
    )
    return when(
        is_unparseable(column, data_type), raise_error(error_message)
    ).otherwise(parsed)


def sentinel_state(column: str, data_type: str) -> Column:
    """Return each value's parse status under ``sentinel_cast``: ``missing``, ``bad`` or ``value``."""
    return (
        when(is_missing(column), "missing")
        .when(is_unparseable(column, data_type), "bad")
        .otherwise("value")
    )


def conformed_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Build expressions that select the spec's columns by name and cast them to their declared types.

    Missing columns are filled with null. Columns not in the spec raise an error, as their values would be lost.
    """
    source_types = dict(df.dtypes)
    unknown_columns = [column for column in source_types if column not in spec.columns]
    if unknown_columns:
        raise ValueError(f"{spec.name} has no columns named {unknown_columns}")

    def cast_column(column: str, data_type: str) -> Column:
        if source_types.get(column) == "string" and data_type != "string":
            return parse_as(column, data_type).alias(column)
        source_sql = quote_identifier(column) if column in source_types else "NULL"
        return expr(f"CAST({source_sql} AS {data_type}) AS {quote_identifier(column)}")

    return [
        cast_column(column, data_type) for column, data_type in spec.columns.items()
    ]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform the DataFrame to the spec's exact column names, order and types."""
    if df.dtypes == list(spec.columns.items()):
        return df
    return df.select(conformed_columns(df, spec))
