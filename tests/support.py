"""Shared test helpers for building small tables, creating DuckDB views and comparing rows."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.cleaning import conform
from lapledger.operators.frames import records_to_dataframe
from lapledger.schemas import EXPORTED_TABLES, OPERATIONAL, RAW, TableSpec
from lapledger.sources.tables import Tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def make_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = TableSpec.of("rows", ddl).columns
    return records_to_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], ddl
    )


def make_operational_table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build an operational table with only the listed columns populated."""
    spec = OPERATIONAL[name]
    ddl = ", ".join(f"{column} {spec.columns[column]}" for column in columns.split())
    return conform(make_dataframe(spark, ddl, rows), spec)


def make_tables(spark: SparkSession, **contents: tuple[str, Iterable[tuple]]) -> Tables:
    """Build operational tables from ``name=(columns, rows)`` arguments. Unspecified tables are empty."""
    populated = {
        name: make_operational_table(spark, name, *content)
        for name, content in contents.items()
    }
    return Tables(
        lambda name: records_to_dataframe(spark, [], OPERATIONAL[name].ddl)
    ).replacing(**populated)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
    )


def write_parquet(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in RAW[name].columns.items()
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, row_group_size=500)


def write_archive(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name in EXPORTED_TABLES:
        write_parquet(output_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(output_dir)


def write_raw_csv(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one raw CSV file per table without using Spark."""
    output_dir.mkdir(exist_ok=True)
    for name in {*EXPORTED_TABLES, *tables}:
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, RAW[name].columns, quoting=csv.QUOTE_ALL, lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(tables.get(name, ()))
    return str(output_dir)


def read_output_text(output_dir: Path) -> str:
    """Concatenate the part files in a Spark output directory in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXPORTED_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual_rows, expected_rows = (
        sorted_tuples(zip(*table.to_pydict().values(), strict=True))
        for table in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), (got, wanted)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, _rounded(value) if isinstance(value, float) else value)
        for value in row
    )


def _rounded(value: float) -> float:
    return math.inf if math.isnan(value) else round(value, 6)
