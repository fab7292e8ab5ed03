"""Stopping a job at a chosen step, as a crash would."""

import itertools
from contextlib import contextmanager

import pytest


class Stopped(Exception):
    """The staged end of a job."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1):
    """Expect the block to stop at the given call of a method."""
    original = getattr(owner, method)
    calls = itertools.count(1)

    def stop_or_continue(*arguments):
        if next(calls) >= call:
            raise Stopped
        return original(*arguments)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as failure:
        patch.setattr(owner, method, stop_or_continue)
        yield
    assert failure.type is Stopped or Stopped.__name__ in str(
        failure.value
    ), failure.value
