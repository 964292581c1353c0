"""Fault injection helpers that simulate a node failure in the middle of a job."""

from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job terminating without cleanup."""


def crash_after_call(target: object, name: str, after_call: int = 1):
    """Return a patch that makes a function raise SimulatedCrash after its `after_call`-th call completes."""
    original = getattr(target, name)
    call_counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_call:
            raise SimulatedCrash
        return result

    return patch.object(target, name, call_then_crash)
