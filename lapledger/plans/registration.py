"""Driver registration with separate unique constraints on ``driverref`` and ``url``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lapledger.functions.text import normalize_name
from lapledger.operators.integrity import has_null
from lapledger.operators.uniqueness import resolve_unique_conflicts
from lapledger.runtime import Scratch, materialize
from lapledger.schemas import TableSpec
from lapledger.sources.store import TableStore

REGISTER = TableSpec.of(
    "register",
    "driverid bigint, driverref string, url string, is_active boolean",
    "driverid",
)

_UNIQUE = ["ref_key", "url_key"]


def _with_normalized_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"ref_key": normalize_name("driverref"), "url_key": normalize_name("url")}
    )


def register_sign_ups(store: TableStore, sign_ups_df: DataFrame) -> DataFrame:
    """Append a batch to the register table as if its rows were inserted one at a time, by ascending ``driverid``.

    Returns each row's ``outcome``: ``incomplete`` if ``driverref`` or ``url`` is missing, ``ref_taken`` or
    ``url_taken`` if an earlier accepted row has that value, else ``accepted``. Accepted rows are active by default.
    """
    store.create(REGISTER)
    existing_df = _with_normalized_keys(store.read(REGISTER.name))
    incoming_df = _with_normalized_keys(
        sign_ups_df.select("driverid", "driverref", "url")
    )
    candidates_df = (
        incoming_df.dropna(subset=_UNIQUE)
        .join(existing_df, "ref_key", "anti")
        .join(existing_df, "url_key", "anti")
    )

    with Scratch(store.spark) as scratch:
        accepted_df = resolve_unique_conflicts(
            candidates_df, "driverid", _UNIQUE, scratch
        )
        ref_owners_df = accepted_df.selectExpr(
            "ref_key", "driverid AS holder", "false AS is_member"
        ).unionByName(
            existing_df.selectExpr("ref_key", "driverid AS holder", "true AS is_member")
        )
        outcome = (
            when(has_null(_UNIQUE), "incomplete")
            .when(expr("is_member OR holder < driverid"), "ref_taken")
            .when(expr("holder = driverid"), "accepted")
            .otherwise("url_taken")
        )
        outcomes_df = materialize(
            incoming_df.join(ref_owners_df, "ref_key", "left")
            .select("driverid", "driverref", "url", outcome.alias("outcome"))
            .withColumn("is_active", when(col("outcome") == "accepted", True))
        )
    store.append(REGISTER, outcomes_df.filter("is_active").drop("outcome"))
    return outcomes_df.select("driverid", "outcome", "is_active")
