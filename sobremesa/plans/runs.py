"""A log of task outcomes, used to resume interrupted runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from itertools import count
from typing import NamedTuple

from sobremesa.sources.locations import Journal, Location

log = logging.getLogger(__name__)

# A task receives the log records of upstream tasks, keyed by name, and returns fields to add to its own record.
Task = Callable[[Mapping[str, dict]], dict]


class Run(NamedTuple):
    """A run number and the records of its completed or skipped tasks."""

    number: int
    finished: dict[str, dict]


class RunLog:
    """Stores one record per task attempt, with status done, skipped or failed."""

    def __init__(self, folder: Location) -> None:
        self._journal = Journal(folder)

    def last_run(self) -> Run:
        records = []
        for record_number in range(self._journal.last_number(), 0, -1):
            record = self._journal.record(record_number)
            if records and record["run"] != records[0]["run"]:
                break
            records.insert(0, record)
        finished = {
            record["task"]: record for record in records if record["status"] != "failed"
        }
        return Run(records[0]["run"] if records else 0, finished)

    def complete(
        self, tasks: Mapping[str, Task], retries: int, retry_seconds: float
    ) -> list[dict]:
        """Resume the last run if it was interrupted, otherwise start a new one. Return one record per task."""
        run = self.last_run()
        if not run.number or run.finished.keys() >= tasks.keys():
            run = Run(run.number + 1, {})
        for name, task in tasks.items():
            if name not in run.finished:
                run.finished[name] = self._attempts(
                    run, name, task, retries, retry_seconds
                )
        return [run.finished[name] for name in tasks]

    def _attempts(
        self, run: Run, name: str, task: Task, retries: int, retry_seconds: float
    ) -> dict:
        for attempt in count(1):
            record = {
                "run": run.number,
                "task": name,
                "attempt": attempt,
                "started": datetime.now(UTC).isoformat(),
            }
            try:
                record |= {"status": "done", **task(run.finished)}
            except Exception as error:
                log.exception("%s failed on attempt %d", name, attempt)
                self._journal.append(
                    record | {"status": "failed", "error": repr(error)}
                )
                if attempt > retries:
                    raise
                time.sleep(retry_seconds * attempt)
            else:
                self._journal.append(record)
                return record
