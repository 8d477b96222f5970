from __future__ import annotations

import pytest

from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import MAX_BROADCAST_ROWS


@pytest.fixture(params=[MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default broadcast threshold, and with every lookup forced to use a shuffle join."""
    monkeypatch.setattr(Lookup.__init__, "__defaults__", (request.param,))
