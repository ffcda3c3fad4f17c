"""PageRank and Elo driver ratings based on finishing order. Neither materializes a row per driver pair.

Both hash each race's drivers into bounded-size buckets called heats, so a window partition holds at most two heats.
A typical race fits in one heat.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_set, count, expr, lit

from lapledger.analytics.common import join_race_columns
from lapledger.operators.frames import records_to_dataframe, union_all
from lapledger.operators.skew import with_aggregates
from lapledger.runtime import (
    Scratch,
    broadcast_if_small,
    cached,
    checkpoint_with_metrics,
)
from lapledger.schemas import CAR_KEY
from lapledger.sources.tables import Tables

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
SEASON_K_FACTOR = 200.0

# Target drivers per heat for pairwise comparisons (Elo) and running totals (PageRank), respectively.
_DUEL_HEAT = 1000
_TOTAL_HEAT = 100_000
# Drivers with more races than this are salted across multiple partitions.
_RACES_PER_SALT = 10_000

_RATING_SCHEMA = "year int, driverid bigint, duels bigint, rating_before double, rating_after double, last_year int"

# A driver's actual minus expected score, summed over all opponents. A self-comparison contributes exactly zero.
_ACTUAL_MINUS_EXPECTED_SQL = f"""aggregate(rivals, 0D, (total, rival) -> total
    + (1 + sign(rival.place - place)) / 2
    - 1 / (1 + pow(10, (rival.rating - rating) / {RATING_SCALE}D)))"""


def _best_positions_with_heats(tables: Tables, heat_size: int) -> DataFrame:
    """Return each driver's best ``place`` and assigned ``heat`` per race, with ``starters`` and ``heats`` counts."""
    valid_results = tables.results.dropna(subset=[*CAR_KEY, "positionorder"])
    positions = valid_results.groupBy(CAR_KEY).agg(
        expr("bigint(min(positionorder)) AS place")
    )
    return (
        with_aggregates(positions, ["raceid"], {"starters": count("place")})
        .withColumn("heats", ceil(col("starters") / heat_size))
        .withColumn("heat", expr("pmod(xxhash64(driverid), heats)"))
    )


def driver_dominance_rank(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on a graph with an edge from each driver to every driver who finished ahead of them.

    A driver's incoming score in a race is the sum of the contributions of all cars behind, computed as a running
    total. The score of unbeaten drivers (dangling nodes) is redistributed uniformly. Scores sum to 1.

    Positions are partitioned once by driver and salt, so the join in each iteration shuffles only the scores.
    """
    positions = with_aggregates(
        _best_positions_with_heats(tables, _TOTAL_HEAT),
        ["driverid"],
        {"races": count("place")},
    )
    salt_count_sql = f"ceil(races / {_RACES_PER_SALT})"
    salted = positions.withColumn(
        "salt", expr(f"pmod(xxhash64(raceid), {salt_count_sql})")
    ).drop("starters", "races")
    with cached(
        salted.repartition("driverid", "salt").sortWithinPartitions("driverid", "salt")
    ) as positions:
        drivers, metrics = checkpoint_with_metrics(
            _with_preceding_total(positions.withColumn("weight", lit(1)), "place")
            .groupBy("driverid")
            .agg(expr("count(*) AS races"), expr("sum(total) AS defeats")),
            unbeaten=expr("count_if(defeats = 0)"),
        )
        driver_count = max(metrics["rows"], 1)
        scores = drivers.withColumn("score", lit(1 / driver_count))
        dangling_score = metrics["unbeaten"] / driver_count

        for _ in range(iterations):
            contributions = scores.selectExpr(
                *drivers.columns,
                "try_divide(score, defeats) AS weight",
                f"explode(sequence(0, {salt_count_sql} - 1)) AS salt",
            )
            base_score = (1 - damping + damping * dangling_score) / driver_count
            scores, metrics = checkpoint_with_metrics(
                _with_preceding_total(
                    positions.join(contributions.hint("merge"), ["driverid", "salt"]),
                    "-place",
                )
                .groupBy(drivers.columns)
                .agg(expr(f"{base_score}D + {damping}D * sum(total) AS score")),
                unbeaten=expr("coalesce(sum(if(defeats = 0, score, 0)), 0)"),
            )
            dangling_score = metrics["unbeaten"]
    return scores.drop("defeats")


def _with_preceding_total(cars: DataFrame, order_by: str) -> DataFrame:
    """Add ``total``, the sum of ``weight`` over cars in the same race that sort strictly earlier by ``order_by``.

    For multi-heat races, per-position weight totals are replicated to every heat and replace the per-car weights.
    """
    position_weights = (
        cars.filter("heats > 1")
        .groupBy("raceid", "heats", "place")
        .agg(F.sum("weight").alias("weight"))
    )
    replicated = position_weights.withColumn(
        "heat", expr("explode(sequence(0, heats - 1))")
    )
    combined = cars.withColumn("weight", expr("if(heats = 1, weight, 0)")).unionByName(
        replicated, allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy("raceid", "heat")
        .orderBy(expr(order_by))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return combined.withColumn(
        "total", coalesce(F.sum("weight").over(preceding_window), lit(0))
    ).filter("driverid IS NOT NULL")


def driver_season_ratings(tables: Tables) -> DataFrame:
    """Compute Elo ratings, updated once per season from pairwise comparisons between all drivers in each race.

    Each season depends on the previous one, so seasons run sequentially and their races in parallel. Entries are
    written partitioned by year so each step reads one partition. Ratings are carried forward only until the
    driver's final season.
    """
    spark = tables.results.sparkSession
    entries = join_race_columns(
        _best_positions_with_heats(tables, _DUEL_HEAT).filter("starters > 1"),
        tables,
        "year",
    ).drop("starters")
    entries = with_aggregates(entries, ["driverid"], {"last_year": F.max("year")})

    ratings = records_to_dataframe(spark, [], _RATING_SCHEMA)
    rating_count = 0
    season_ratings = [ratings]
    with Scratch(spark) as scratch:
        entries, entry_metrics = scratch.save_measured(
            entries.hint("rebalance", "year"), ["year"], years=collect_set("year")
        )
        for year in sorted(entry_metrics["years"]):
            prior_ratings = ratings.filter(f"last_year >= {year}").selectExpr(
                "driverid", "last_year", "rating_after AS rating"
            )
            starters = (
                entries.filter(f"year = {year}")
                .join(
                    broadcast_if_small(prior_ratings.drop("last_year"), rating_count),
                    "driverid",
                    "left",
                )
                .fillna({"rating": INITIAL_RATING})
            )
            ratings, rating_metrics = checkpoint_with_metrics(
                _update_season_ratings(prior_ratings, _with_opponents_by_heat(starters))
            )
            rating_count = rating_metrics["rows"]
            season_ratings.append(ratings)
    return union_all(season_ratings).filter("duels > 0").drop("last_year")


def _with_opponents_by_heat(starters: DataFrame) -> DataFrame:
    """Return one row per starter and heat, with that heat's opponents (``rivals``) and comparison count (``duels``).

    Each pair of heats gets its own window partition, which distributes a very large race's comparisons across tasks.
    """
    window_sql = (
        "PARTITION BY raceid, least(heat, rival_heat), greatest(heat, rival_heat)"
    )
    lower_heat_sql, higher_heat_sql = (
        f"collect_list(if(heat {op} rival_heat, struct(place, rating), NULL))"
        for op in ("<=", ">")
    )
    return (
        starters.withColumn("rival_heat", expr("explode(sequence(0, heats - 1))"))
        .withColumn(
            "rivals",
            expr(
                f"if(heat < rival_heat, {higher_heat_sql} OVER ({window_sql}), {lower_heat_sql} OVER ({window_sql}))"
            ),
        )
        .withColumn("duels", expr("size(rivals) - int(heat = rival_heat)"))
    )


def _update_season_ratings(prior_ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one season's Elo update. Drivers who did not race keep their rating, with null ``year`` and ``duels``."""
    return (
        matchups.selectExpr(
            "driverid",
            "last_year",
            "rating",
            "year",
            "duels",
            f"{_ACTUAL_MINUS_EXPECTED_SQL} AS surplus",
        )
        .unionByName(prior_ratings, allowMissingColumns=True)
        .groupBy("driverid", "last_year", "rating")
        .agg(
            expr("max(year) AS year"),
            expr("sum(duels) AS duels"),
            expr("sum(surplus) AS surplus"),
        )
        .selectExpr(
            "year",
            "driverid",
            "duels",
            "rating AS rating_before",
            f"rating + coalesce({SEASON_K_FACTOR}D * surplus / duels, 0) AS rating_after",
            "last_year",
        )
    )
