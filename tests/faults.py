"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stopping_at(
    owner: object, name: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise `Stopped` on call `call_no`, running it first if `after` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    with patch.object(owner, name, wrapper):
        yield
