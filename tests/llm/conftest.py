import pytest

from zonecast.llm import frames


@pytest.fixture
def at_scale(spread_out: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable lookup table broadcasts so small inputs use large-scale code paths."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
