"""Detect duplicate driver records, which split one driver's totals across several ids in reports."""

from pyspark.sql import DataFrame

from lapledger.operators.similarity import find_similar_spellings
from lapledger.runtime import materialize
from lapledger.sources.tables import Tables


def duplicate_driver_candidates(tables: Tables, max_edits: int = 2) -> DataFrame:
    """Find driver pairs with the same date of birth and forename, and surnames within edit distance ``max_edits``.

    Names are trimmed and lowercased before comparison. Spellings are matched first and then joined back to drivers,
    so only matching driver pairs are generated, even when many drivers share a placeholder date of birth.
    """
    blocking_keys = ["dob", "forename"]
    drivers = materialize(
        tables.drivers.selectExpr(
            "dob",
            "lower(trim(forename)) AS forename",
            "lower(trim(surname)) AS surname",
            "driverid",
        ).filter("dob IS NOT NULL AND forename != '' AND surname != ''")
    )
    return (
        find_similar_spellings(drivers, blocking_keys, "surname", max_edits)
        .join(
            drivers.toDF(*blocking_keys, "text_a", "id_a"), [*blocking_keys, "text_a"]
        )
        .join(
            drivers.toDF(*blocking_keys, "text_b", "id_b"), [*blocking_keys, "text_b"]
        )
        .filter("text_a != text_b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS driver_a",
            "greatest(id_a, id_b) AS driver_b",
            "dob",
            "distance",
        )
    )
