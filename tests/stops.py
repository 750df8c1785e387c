"""Fault injection helpers that crash a job around a commit."""

from contextlib import contextmanager

import pytest

from fleetmart.sources.folders import HadoopFolder


class SimulatedCrash(Exception):
    """Raised to simulate a crash or an operator killing the job."""


@contextmanager
def stopped_at_publication(number: int = 1, *, published: bool = False):
    """Inject and expect a crash just before the ``number``-th commit, or just after it if ``published``."""
    original_publish_text = HadoopFolder.publish_text
    calls = []

    def publish_with_crash(folder, name, text):
        calls.append(name)
        if len(calls) < number or published:
            original_publish_text(folder, name, text)
        if len(calls) == number:
            raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "publish_text", publish_with_crash)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
