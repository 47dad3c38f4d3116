import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the fallback join path used when the smaller side exceeds the broadcast threshold."""
    monkeypatch.setattr("loadloom.llm.rows.BROADCAST_ROWS", 2)
