"""Parsers for numbers, dates, durations and clock times that an export stores as strings.

Each parser takes the name of a string column and returns null for unparseable values, with ANSI mode on or
off. Input is validated with a regex, because Spark's casts are too lenient (``1d``, ``NaN``, ``2021-7``)
and are slow on invalid values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull

# The export's null marker. It is treated as a plain string until the column is converted to its target type.
MISSING_MARKER = r"\N"

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_AT_MOST_TEN_SIGNIFICANT_DIGITS = r"^(?=[\s+-]*+[0.]*+(\d\.?){0,10}+[0.]*+(?!\d))"
_ALL_ZEROS = r"^[^1-9]*([eE]|\z)"
_SMALL_COUNT = r"^\d{1,9}\z"
_PLAIN_ID = r"^\d{1,18}\z"
_ID = r"^\s*[+-]?\d+(\.0*)?\s*\z"
_TIME_OF_DAY = r"\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)? ?(Z|UTC|[+-]\d{2}(:?\d{2})?)?"
_DATE = r"^\s*(\d{4}-\d{2}-\d{2})([ T]" + _TIME_OF_DAY + r")?\s*\z"
_DURATION = r"^\d{1,2}(:\d{2}){0,2}\.\d{3}\z"
_CLOCK_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and keywords are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def is_missing(column: str) -> Column:
    """Return true where the value is null or the export's null marker."""
    quoted = quote_identifier(column)
    return expr(f"{quoted} IS NULL OR {quoted} = r'{MISSING_MARKER}'")


def whole_number(column: str) -> Column:
    """Parse a 32-bit integer, accepting ``7``, `` 07``, ``7.0`` and ``7e0``, but not ``7.5``.

    A 32-bit integer has at most ten significant digits, which a double preserves, so a fractional value is
    never rounded to an integer.
    """
    quoted = quote_identifier(column)
    value = f"try_cast({quoted} AS DOUBLE)"
    return expr(f"""
        CASE
            WHEN {quoted} = r'{MISSING_MARKER}' THEN NULL
            WHEN {quoted} RLIKE r'{_SMALL_COUNT}' THEN try_cast({quoted} AS INT)
            WHEN {quoted} NOT RLIKE r'{_AT_MOST_TEN_SIGNIFICANT_DIGITS}{_NUMBER}' THEN NULL
            WHEN {quoted} RLIKE r'{_ALL_ZEROS}' THEN 0
            WHEN {value} % 1 = 0 AND {value} != 0 THEN try_cast({value} AS INT)
        END""")


def identifier(column: str) -> Column:
    """Parse a 64-bit ID. A zero fraction is allowed, since some tools write ``7.0`` in columns containing nulls."""
    quoted = quote_identifier(column)
    return expr(f"""
        CASE
            WHEN {quoted} RLIKE r'{_PLAIN_ID}' THEN try_cast({quoted} AS BIGINT)
            WHEN {quoted} RLIKE r'{_ID}' THEN try_cast(substring_index({quoted}, '.', 1) AS BIGINT)
        END""")


def decimal_number(column: str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    quoted = quote_identifier(column)
    value = f"try_cast({quoted} AS DOUBLE)"
    return expr(
        f"CASE WHEN {quoted} RLIKE r'{_NUMBER}' AND abs({value}) < double('inf') THEN {value} END"
    )


def iso_date(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Any trailing time or offset is discarded and never shifts the date."""
    quoted = quote_identifier(column)
    return expr(f"""
        CASE WHEN {quoted} RLIKE r'{_DATE}' AND {quoted} NOT RLIKE r'^\\s*0000'
            THEN try_cast(regexp_extract({quoted}, r'{_DATE}', 1) AS DATE)
        END""")


def duration_ms(column: str) -> Column:
    """Parse a strict ``s.mmm``, ``m:ss.mmm`` or ``h:mm:ss.mmm`` duration into milliseconds."""
    quoted = quote_identifier(column)
    seconds, minutes, hours = (
        f"try_cast(substr({quoted}, {start}, 2) AS BIGINT)" for start in (-6, -9, -12)
    )
    return expr(f"""
        CASE WHEN {quoted} RLIKE r'{_DURATION}' THEN
            try_cast(right({quoted}, 3) AS BIGINT) + 1000 * {seconds}
            + if(length({quoted}) > 6, 60000 * {minutes}, 0)
            + if(length({quoted}) > 9, 3600000 * {hours}, 0)
        END""")


def clock_seconds(column: str) -> Column:
    """Parse a strict ``HH:mm:ss`` time into seconds since midnight."""
    quoted = quote_identifier(column)
    hours, minutes, seconds = (
        f"try_cast(substr({quoted}, {start}, 2) AS INT)" for start in (1, 4, 7)
    )
    return expr(
        f"CASE WHEN {quoted} RLIKE r'{_CLOCK_TIME}' THEN 3600 * {hours} + 60 * {minutes} + {seconds} END"
    )


_PARSERS = {
    "int": whole_number,
    "bigint": identifier,
    "double": decimal_number,
    "date": iso_date,
}


def parse_as(column: str, data_type: str) -> Column:
    """Parse a string column as the given Spark type."""
    if data_type in _PARSERS:
        return _PARSERS[data_type](column)
    return col(quote_identifier(column)).try_cast(data_type)


def is_unparseable(column: str, data_type: str) -> Column:
    """Return true where a value is present but cannot be parsed as the given Spark type."""
    return ~is_missing(column) & isnull(parse_as(column, data_type))
