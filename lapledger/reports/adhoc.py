"""Parameterized ad hoc SQL queries over the tables."""

import re
from collections.abc import Iterable, Mapping
from contextlib import suppress
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapledger.schemas import OPERATIONAL
from lapledger.sources.tables import Tables


def run_sql(
    spark: SparkSession,
    tables: Tables,
    statement: str,
    params: Mapping[str, Any],
    table_names: Iterable[str] = tuple(OPERATIONAL),
) -> DataFrame:
    """Run a query against the named tables, binding each ``:name`` parameter marker from ``params``.

    Spark binds parameters after parsing the statement, so they cannot inject SQL. An unbound parameter raises
    an error. The tables are scoped to this statement, and no temporary view is left in the session.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    referenced_tables = {}
    for name in tokens.intersection(table_names):
        # The token may be a column alias, so a missing table of that name is not an error.
        with suppress(AnalysisException, LookupError):
            referenced_tables[name] = tables[name]
    if not referenced_tables:
        return spark.sql(statement, args=dict(params))
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    body = statement.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{body}\n)", args=dict(params), **referenced_tables
    )
