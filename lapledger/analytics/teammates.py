"""Teammate analytics. Two drivers are teammates if they have a result for the same team in the same race."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, expr, lit, struct, xxhash64

from lapledger.functions.text import matches_name
from lapledger.operators.frames import union_all
from lapledger.operators.graph import connected_components
from lapledger.operators.skew import join_aggregate, with_aggregates
from lapledger.runtime import (
    Scratch,
    broadcast_if_small,
    cached,
    checkpoint_with_metrics,
    materialize,
)
from lapledger.sources.tables import Tables

_RACE_TEAM_KEY = ["raceid", "constructorid"]


def teammate_head_to_head(tables: Tables) -> DataFrame:
    """Count shared races and how often each driver finished ahead, per team and pair of teammates.

    Results are first deduplicated to each driver's best finish, so the self-join yields one row per pair, team and race.
    """
    finishes = (
        tables.results.dropna(subset=[*_RACE_TEAM_KEY, "driverid", "positionorder"])
        .groupBy(*_RACE_TEAM_KEY, "driverid")
        .agg(F.min("positionorder"))
    )
    return (
        finishes.toDF(*_RACE_TEAM_KEY, "driver_a", "order_a")
        .join(finishes.toDF(*_RACE_TEAM_KEY, "driver_b", "order_b"), _RACE_TEAM_KEY)
        .filter("driver_a < driver_b")
        .groupBy("constructorid", "driver_a", "driver_b")
        .agg(
            expr("count(*) AS meetings"),
            expr("count_if(order_a < order_b) AS a_ahead"),
            expr("count_if(order_b < order_a) AS b_ahead"),
        )
    )


def teammate_components(tables: Tables) -> DataFrame:
    """Return each driver's connected component (identified by its lowest driver id) and direct teammate count."""
    with Scratch(tables.results.sparkSession) as scratch:
        memberships = scratch.save(_teammate_groups(tables))
        # An edge from each member to the group's lowest id gives the same components as edges between all pairs.
        labels = connected_components(
            memberships.select("driverid", "first"), scratch
        ).toDF("driverid", "lowest")
        sizes = labels.groupBy(expr("lowest AS component_id")).agg(
            expr("count(*) + 1 AS component_size")
        )
        drivers = (
            tables.results.select("driverid")
            .dropna()
            .distinct()
            .join(labels, "driverid", "left")
            .join(_teammate_counts(memberships, scratch), "driverid", "left")
            .withColumn("component_id", coalesce("lowest", "driverid"))
        )
        return materialize(
            join_aggregate(drivers, sizes, ["component_id"], "left")
            .fillna({"component_size": 1, "teammates": 0})
            .select("driverid", "component_id", "component_size", "teammates")
        )


def teammate_distance(tables: Tables, forename: str, surname: str) -> DataFrame:
    """Compute the shortest teammate-graph distance from any driver with the given name to each reachable driver.

    ``via_driverid`` is the lowest id among the teammates one hop closer. The breadth-first search goes from drivers
    to their teammate groups and back, so its cost scales with the number of memberships rather than driver pairs.
    """
    source_drivers = tables.drivers.filter(
        matches_name("forename", forename) & matches_name("surname", surname)
    )
    frontier, metrics = checkpoint_with_metrics(
        source_drivers.selectExpr(
            "driverid", "0 AS distance", "bigint(NULL) AS via_driverid"
        )
    )
    levels = [frontier]
    min_distance = expr("min(distance) AS distance")
    with cached(_teammate_groups(tables).select("crew", "driverid")) as memberships:
        membership_count = memberships.count()
        while metrics["rows"]:
            frontier_groups = (
                memberships.join(
                    broadcast_if_small(frontier, metrics["rows"]), "driverid"
                )
                .groupBy("crew")
                .agg(
                    expr("min(distance) + 1 AS distance"),
                    expr("min(driverid) AS via_driverid"),
                )
            )
            teammates = join_aggregate(
                memberships,
                broadcast_if_small(frontier_groups, membership_count),
                ["crew"],
            ).drop("crew")
            # Any already visited teammate of the frontier must be in the current or previous level.
            candidates = union_all([teammates, *levels[-2:]])
            distances = candidates.groupBy("driverid").agg(
                min_distance, expr("min(via_driverid) AS via_driverid")
            )
            frontier, metrics = checkpoint_with_metrics(
                distances.filter(f"distance = {len(levels)}")
            )
            levels.append(frontier)
    return union_all(levels)


def _teammate_groups(tables: Tables) -> DataFrame:
    """Return one row per member of each teammate group (``crew``), with the group's lowest driver id as ``first``.

    A group is the two or more drivers of one team in one race. Groups are keyed by their member set, so identical
    lineups are deduplicated across races.
    """
    entries = tables.results.select(*_RACE_TEAM_KEY, "driverid").dropna().distinct()
    memberships = with_aggregates(
        entries,
        _RACE_TEAM_KEY,
        {"crew": _set_digest("driverid"), "first": F.min("driverid")},
    )
    return (
        memberships.filter("crew.size > 1")
        .select("crew", "first", "driverid")
        .distinct()
    )


def _set_digest(column: str) -> Column:
    """Aggregate a group of distinct values into a struct of its size and an order-independent 128-bit hash."""
    hash_parts = (
        bit_xor(xxhash64(lit(part), column)).alias(part) for part in ("high", "low")
    )
    return struct(count("*").alias("size"), *hash_parts)


def _teammate_counts(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Count distinct teammates per driver: the other members of their largest group, plus any from other groups.

    The largest group is counted by size and never expanded into pairs. Drivers with identical group memberships
    are collapsed into one cohort, which keeps the self-join small when groups overlap heavily.
    """
    driver_cohorts = memberships.groupBy("driverid").agg(
        _set_digest("crew").alias("cohort"), F.max("crew").alias("largest")
    )
    driver_cohorts = scratch.save(driver_cohorts)
    cohorts = driver_cohorts.groupBy("cohort", "largest").agg(
        F.min("driverid").alias("driverid"), count("*").alias("heads")
    )
    cohort_memberships = scratch.save(
        join_aggregate(memberships, cohorts, ["driverid"])
    )
    other_counts = (
        _mates_elsewhere(cohort_memberships)
        .distinct()
        .groupBy("cohort")
        .agg(F.sum("heads").alias("others"))
    )
    return join_aggregate(driver_cohorts, other_counts, ["cohort"], "left").selectExpr(
        "driverid", "largest.size - 1 + coalesce(others, 0) AS teammates"
    )


def _mates_elsewhere(seats: DataFrame) -> DataFrame:
    """For each ``cohort``, return the teammate cohorts outside its largest group, with their sizes (``heads``)."""
    return (
        seats.filter("crew != largest")
        .select("cohort", "crew", "largest")
        .join(seats.selectExpr("crew", "driverid AS mate", "heads"), "crew")
        .join(
            seats.selectExpr("crew AS largest", "driverid AS mate"),
            ["largest", "mate"],
            "anti",
        )
        .select("cohort", "mate", "heads")
    )
