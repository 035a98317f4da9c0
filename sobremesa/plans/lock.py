"""Lease-based distributed lock that allows one run at a time per output folder."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from sobremesa.sources.locations import Location

_RELEASED = "released"


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def exclusive(folder: Location, lease_seconds: float) -> Iterator[None]:
    """Hold the lock in ``folder`` for the duration of the block, or raise :class:`AlreadyRunning`.

    A run acquires the lock by exclusively creating the next numbered lease file, and renews it with a
    heartbeat. If the run is killed, its lease expires after ``lease_seconds`` and needs no manual cleanup.
    """
    last_number = max(
        (int(name) for name in folder.names() if name.isdigit()), default=0
    )
    previous_lease = folder / last_number
    lease = folder / (last_number + 1)
    if (
        last_number
        and previous_lease.read_text() != _RELEASED
        and time.time() - previous_lease.modified_at() < lease_seconds
    ):
        raise AlreadyRunning(f"{previous_lease} is held by an active run")
    try:
        lease.write_text(overwrite=False)
    except Py4JJavaError as error:
        if lease.exists():
            raise AlreadyRunning(f"another run has just taken {lease}") from error
        raise

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.write_text()

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        lease.write_text(_RELEASED)
