"""Helpers for creating, unioning and joining DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, is_dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, inline, lit

from lapledger.functions.values import typed_literal


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Any], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from dicts or dataclasses using the ``ddl`` schema."""
    rows = [asdict(record) if is_dataclass(record) else record for record in records]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{ddl}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table DataFrames, adding a leading ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {column: f"_right_{column}" for column in join_keys}
    condition = reduce(
        operator.and_,
        (equal_null(column, alias) for column, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
