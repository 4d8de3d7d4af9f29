"""Fault injection for simulating interrupted jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from merchlake.sources.output import Output

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(method: str, call: int) -> Iterator[None]:
    """Inject a failure before call number ``call`` (1-based) of an `Output` method and assert the block raises it."""
    original_method = getattr(Output, method)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Output, method, fail_on_nth_call)
        yield
