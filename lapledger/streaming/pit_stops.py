"""Streaming jobs for the pit-stop feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lag
from pyspark.sql.streaming import StreamingQuery

from lapledger.functions.parsing import clock_seconds
from lapledger.operators.frames import join_null_safe
from lapledger.operators.spreading import estimate_row_count, repartition_by_size
from lapledger.runtime import map_concurrently
from lapledger.schemas import CAR_KEY, LAP_KEY, TableSpec
from lapledger.streaming.feeds import StreamTarget

_race_bucketed_spec = partial(TableSpec.of, bucket_by="raceid")

PIT_LAPS = _race_bucketed_spec(
    "pit_laps",
    "raceid bigint, driverid bigint, lap int, stop int, pit_ms int, position int, lap_ms int, track_ms bigint",
)
PIT_SESSIONS = _race_bucketed_spec(
    "pit_sessions",
    "raceid bigint, first_time string, last_time string, stops bigint",
    "raceid",
    "first_time",
)

# State tables retain past input so that new rows can be matched with earlier ones, however old.
_STOPS_SEEN = _race_bucketed_spec(
    "pit_laps_stops_seen",
    "raceid bigint, driverid bigint, lap int, stop int, pit_ms int",
)
_LAPS_SEEN = _race_bucketed_spec(
    "pit_laps_laps_seen",
    "raceid bigint, driverid bigint, lap int, position int, lap_ms int",
)
_TIMES_SEEN = _race_bucketed_spec(
    "pit_sessions_times_seen", "raceid bigint, driverid bigint, second int"
)


def match_stops_with_laps(
    stops: DataFrame, laps: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Join pit stops to their laps, split lap time into track and pit time, and write each match once.

    Either feed may lag by any amount. A match is written by the first batch in which both sides are available.
    """
    store = target.store
    store.create(PIT_LAPS, _STOPS_SEEN, _LAPS_SEEN)
    combined_feeds = (
        stops.selectExpr(
            *LAP_KEY,
            "stop",
            "milliseconds AS pit_ms",
            f"'{_STOPS_SEEN.name}' AS kept_in",
        )
        .unionByName(
            laps.selectExpr(
                *LAP_KEY,
                "position",
                "milliseconds AS lap_ms",
                f"'{_LAPS_SEEN.name}' AS kept_in",
            ),
            allowMissingColumns=True,
        )
        .dropna(subset=LAP_KEY)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def append_state(spec: TableSpec) -> None:
            target.append_once(
                spec,
                batch.filter(col("kept_in") == spec.name).select(*spec.columns),
                batch_id,
            )

        map_concurrently(store.spark, append_state, [_STOPS_SEEN, _LAPS_SEEN])
        stops_seen, laps_seen, existing = map_concurrently(
            store.spark,
            lambda spec: store.read(spec.name, near=batch),
            [_STOPS_SEEN, _LAPS_SEEN, PIT_LAPS],
        )
        matches = _join_stops_to_laps(
            stops_seen.join(batch.select(CAR_KEY).distinct(), CAR_KEY, "semi"),
            laps_seen,
        )
        store.append(
            PIT_LAPS,
            join_null_safe(matches, existing, [*LAP_KEY, "stop", "pit_ms"], "anti"),
        )

    return target.start(combined_feeds, process_batch)


def _join_stops_to_laps(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Join deduplicated stops and laps, using partitions small enough to sort without spilling.

    Both sides are partitioned by car and 64-lap range. This co-locates a car's laps so they compress well in the
    shuffle, and bounds the number of laps each stop is compared with.
    """
    row_count = estimate_row_count(stops) + estimate_row_count(laps)
    join_key = [*CAR_KEY, "stretch"]
    stops, laps = (
        repartition_by_size(
            df.selectExpr("*", "lap >> 6 AS stretch"), join_key, row_count
        )
        for df in (stops, laps)
    )
    return (
        laps.distinct()
        .join(stops.distinct().withColumnRenamed("lap", "pit_lap"), join_key)
        # Spark would add a plain equality to the join key and shuffle both sides again.
        .filter("lap - pit_lap = 0")
        .selectExpr(
            *LAP_KEY,
            "stop",
            "pit_ms",
            "position",
            "lap_ms",
            "bigint(lap_ms) - pit_ms AS track_ms",
        )
    )


def maintain_pit_sessions(
    stops: DataFrame, target: StreamTarget, gap_seconds: int = 60
) -> StreamingQuery:
    """Maintain each race's pit sessions, in which consecutive stops are at most ``gap_seconds`` apart.

    A late-arriving stop can merge two sessions, so each batch replaces all sessions of the affected races.
    """
    store = target.store
    store.create(PIT_SESSIONS, _TIMES_SEEN)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target.append_once(_TIMES_SEEN, batch, batch_id)
        stops_per_second = (
            store.read(_TIMES_SEEN.name, near=batch)
            .groupBy("raceid", "second")
            .agg(count_distinct("driverid").alias("stops"))
            .join(batch.select("raceid").distinct(), "raceid", "semi")
        )
        store.upsert(
            PIT_SESSIONS,
            _sessionize(stops_per_second, gap_seconds),
            match_on=["raceid"],
        )

    return target.start(
        stops.select(*CAR_KEY, clock_seconds("time").alias("second")).dropna(),
        process_batch,
    )


def _sessionize(stops_per_second: DataFrame, gap_seconds: int) -> DataFrame:
    """Group stop counts into sessions. A window partition has at most 86,400 rows, one per second of the day."""
    race_window = Window.partitionBy("raceid").orderBy("second")
    return (
        stops_per_second.withColumn(
            "after_pause", col("second") - lag("second").over(race_window) > gap_seconds
        )
        .withColumn("session", count_if("after_pause").over(race_window))
        .groupBy("raceid", "session")
        .agg(
            _format_time_of_day("min(second)").alias("first_time"),
            _format_time_of_day("max(second)").alias("last_time"),
            F.sum("stops").alias("stops"),
        )
        .drop("session")
    )


def _format_time_of_day(seconds: str) -> Column:
    return expr(
        f"format_string('%02d:%02d:%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
    )
