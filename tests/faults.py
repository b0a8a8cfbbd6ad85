"""Fault injection that simulates a node failure at a specific point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from trailerlake.sources.files import Folder

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and committing a table version, and assert it is raised."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise OSError(STOP_MESSAGE)
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
