"""Fault injection for failing a job at a chosen stage."""

from contextlib import contextmanager

import pytest

from loadloom.sources.folders import Folder


@contextmanager
def stopped_at(stage: str, after_commit: bool = False):
    """Inject and expect a failure once a matching stage has written its data, just before or after its commit."""
    original_write_record = Folder.write_record

    def failing_write_record(folder, name, record):
        if stage not in name or after_commit:
            original_write_record(folder, name, record)
        if stage in name:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_record", failing_write_record)
        yield
