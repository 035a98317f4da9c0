"""Fault injection helpers for failing a job at a specific step."""

from unittest.mock import patch

from sobremesa.sources.locations import Location


class Outage(RuntimeError):
    """Simulated node failure."""


def inject_failure(target: object, attribute: str):
    """Return a context manager that patches the given function or method to raise ``Outage``."""
    return patch.object(target, attribute, side_effect=Outage)


def inject_failure_before_commit():
    """Return a context manager that fails a multi-table commit at its final step, the commit marker write."""
    original_write_text = Location.write_text

    def fail_on_commit_marker(location: Location, *args: str, **kwargs: bool) -> None:
        if "/_seals/" in location.path:
            raise Outage
        original_write_text(location, *args, **kwargs)

    return patch.object(Location, "write_text", fail_on_commit_marker)
