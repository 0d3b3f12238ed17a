"""Fault injection that simulates a node failure or killed application at a chosen point in a job."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from casemill.sources.filesystem import Folder


@contextmanager
def stopped_before_commit(table_pattern: str) -> Iterator[None]:
    """Inject and expect a failure after a matching table's files are written but before they are committed."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if re.search(f"/{table_pattern}/", folder.path):
            raise RuntimeError("stopped for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
