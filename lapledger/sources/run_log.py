"""A persistent log of each job run, stored alongside the tables that it wrote."""

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from lapledger.sources import files
from lapledger.sources.store import TableStore

log = logging.getLogger(__name__)


class RunLog:
    """Logs completed job steps and saves them under the store's ``_runs`` with the run's start, end and duration."""

    def __init__(self, store: TableStore, job: str):
        self._store = store
        self._job = job
        self._started = datetime.now(UTC)
        self.steps: list[Any] = []
        log.info("%s started at %s", job, self._started.isoformat(timespec="seconds"))

    def add(self, step: Any) -> None:
        log.info("%s", step)
        self.steps.append(step)

    def finish(self) -> list[Any]:
        """Write the run record as JSON and return the steps."""
        start_time = self._started
        end_time = datetime.now(UTC)
        log.info(
            "%s ended at %s after %s",
            self._job,
            end_time.isoformat(timespec="seconds"),
            end_time - start_time,
        )
        run_record = {
            "job": self._job,
            "started": start_time.isoformat(),
            "ended": end_time.isoformat(),
            "seconds": (end_time - start_time).total_seconds(),
            "steps": [asdict(step) for step in self.steps],
        }
        path = f"{self._store.root}/_runs/{start_time:%Y%m%dT%H%M%S%f}-{self._job}.json"
        files.create_text(self._store.spark, path, json.dumps(run_record))
        return self.steps
