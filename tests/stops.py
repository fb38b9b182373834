"""Fault injection helpers for simulating a job crash at a given commit."""

from contextlib import contextmanager
from itertools import count

import pytest

from skyledger.sources.filesystem import Location


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""

    def __str__(self):
        return "stopped for the test"


@contextmanager
def stop_at_commit(number: int, after: bool = False):
    """Inject a crash just before or after the n-th table commit and assert that the block raises it."""
    original_create_json = Location.create_json
    commit_counter = count(1)

    def create_json_or_crash(location, content):
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_create_json(location, content)
        if should_crash:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(SimulatedCrash())
    ):
        patch.setattr(Location, "create_json", create_json_or_crash)
        yield
