import pytest

from camtally.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def lookup_plan(request, monkeypatch):
    """Run a test with both broadcast joins (small tables) and shuffle joins (large tables)."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
