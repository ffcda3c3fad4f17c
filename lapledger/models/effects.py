"""Estimation of driver and team effects on finishing position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapledger.runtime import broadcast_if_small, checkpoint_with_metrics
from lapledger.sources.tables import Tables

_ENTITY_KEY = ["is_team", "entity_id"]
_STATE_COLUMNS = ("entries", "effect", "residual", "direction")
_MAX_ITERATIONS = 1000


def driver_and_team_effects(
    tables: Tables, l2_penalty: float = 10.0, tolerance: float = 0.002
) -> DataFrame:
    """Fit a ridge regression with one ``effect`` per driver and per team, in positions behind the average.

    There are too many coefficients to collect, so they stay in a DataFrame. The normal equations are solved with the
    preconditioned conjugate gradient method, using one join per iteration against results aggregated by driver-team
    pair. The fit converges when every effect is within ``tolerance`` of its optimum with the others held fixed.
    """
    valid_results = tables.results.dropna(
        subset=["driverid", "constructorid", "positionorder"]
    )
    pairs, metrics = checkpoint_with_metrics(
        valid_results.groupBy("driverid", "constructorid").agg(
            expr("count(*) AS results"), expr("sum(positionorder) AS orders")
        ),
        mean=expr("coalesce(sum(orders) / sum(results), 0)"),
    )
    edges = pairs.selectExpr(
        "stack(2, false, driverid, constructorid, true, constructorid, driverid) AS (is_team, entity_id, partner)",
        "results",
        f"orders - results * {metrics['mean']}D AS excess",
    )
    entities, metrics = checkpoint_with_metrics(
        edges.groupBy(_ENTITY_KEY).agg(
            expr("sum(results) AS entries"), expr("sum(excess) AS residual")
        )
    )
    state = entities.selectExpr(
        "*", "0D AS effect", f"residual / (entries + {l2_penalty}D) AS direction"
    )

    diagonal = f"(entries + {l2_penalty}D)"
    metric_exprs = {
        "furthest": expr(f"coalesce(max(abs(residual) / {diagonal}), 0)"),
        "norm": expr(f"sum(residual * residual / {diagonal})"),
        "overlap": expr(f"sum(residual * response / {diagonal})"),
        "response_norm": expr(f"sum(response * response / {diagonal})"),
        "curvature": expr("sum(direction * response)"),
    }
    for _ in range(_MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            _with_matrix_vector_product(state, metrics["rows"], edges, diagonal),
            **metric_exprs,
        )
        if metrics["furthest"] <= tolerance:
            return state.selectExpr(
                "if(is_team, 'constructor', 'driver') AS kind",
                "entity_id",
                "entries",
                "effect",
            )

        step_size = metrics["norm"] / metrics["curvature"]
        # Derive the next residual norm from the existing aggregates to avoid a second pass over the state.
        next_norm = (
            metrics["norm"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["response_norm"]
        )
        residual = f"(residual - {step_size}D * response)"
        state = state.selectExpr(
            *_ENTITY_KEY,
            "entries",
            f"effect + {step_size}D * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / {diagonal} + {next_norm / metrics['norm']}D * direction AS direction",
        )
    raise RuntimeError(f"the effects did not settle within {_MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    state: DataFrame, num_entities: int, edges: DataFrame, diagonal: str
) -> DataFrame:
    """Add ``response``, the product of the normal equations' matrix and the search direction."""
    directions = broadcast_if_small(
        state.select(*_ENTITY_KEY, "direction"), num_entities
    )
    off_diagonal_terms = edges.join(directions, _ENTITY_KEY).selectExpr(
        "NOT is_team AS is_team",
        "partner AS entity_id",
        "results * direction AS response",
    )
    return (
        state.selectExpr("*", f"{diagonal} * direction AS response")
        .unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(_ENTITY_KEY)
        .agg(
            *(expr(f"max({column}) AS {column}") for column in _STATE_COLUMNS),
            expr("sum(response) AS response"),
        )
    )
