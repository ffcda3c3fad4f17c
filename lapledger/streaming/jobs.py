"""Registry of streaming jobs. Each job reads from a feed directory with one subdirectory per raw table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from lapledger.sources.tables import Tables
from lapledger.streaming import laps, pit_stops, results
from lapledger.streaming.feeds import StreamTarget, read_feed


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, its source tables, and whether it needs static lookup tables."""

    run: Callable[..., StreamingQuery]
    feeds: tuple[str, ...]
    needs_parents: bool = False

    def start(
        self,
        feed_dir: str,
        parents: Tables,
        target: StreamTarget,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job. ``parents`` is a static snapshot, so restart the job after loading new races or drivers."""
        streams = [
            read_feed(target.store.spark, f"{feed_dir}/{table}", table, files_per_batch)
            for table in self.feeds
        ]
        return (
            self.run(*streams, parents, target)
            if self.needs_parents
            else self.run(*streams, target)
        )


STREAM_JOBS = {
    "lap_ingest": StreamJob(laps.ingest_laps, ("lap_times",), needs_parents=True),
    "race_board": StreamJob(laps.maintain_race_board, ("lap_times",)),
    "driver_leaderboard": StreamJob(
        results.maintain_leaderboard, ("results",), needs_parents=True
    ),
    "monthly_retirements": StreamJob(
        results.maintain_monthly_retirements, ("results",), needs_parents=True
    ),
    "pit_lap_join": StreamJob(
        pit_stops.match_stops_with_laps, ("pit_stops", "lap_times")
    ),
    "pit_sessions": StreamJob(pit_stops.maintain_pit_sessions, ("pit_stops",)),
}
