"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lapledger.analytics import queries as analytics
from lapledger.audits import queries as audits
from lapledger.models import queries as models
from lapledger.operators import queries as operators
from lapledger.plans import queries as plans
from lapledger.reports import queries as reports
from lapledger.sources import queries as sources
from lapledger.warehouse import queries as warehouse


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions by name, excluding imported functions."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    sources, operators, plans, warehouse, reports, audits, analytics, models
)
