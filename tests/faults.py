"""Fault injection helpers that fail a job after it writes a batch's files but before it publishes them."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from labeltrail.sources.files import Folder


@contextmanager
def stopped_at(table: str, number: int) -> Iterator[None]:
    """Inject a failure when batch ``number`` of ``table`` is published, and assert that the enclosed job raises it."""
    original_publish = Folder.publish

    def publish_or_fail(staging_dir: Folder, location: str) -> Folder:
        if location.endswith(f"/{table}/batch={number}"):
            raise OSError("power cut")
        return original_publish(staging_dir, location)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="power cut"
    ):
        monkeypatch.setattr(Folder, "publish", publish_or_fail)
        yield


def count_table_writes(target_dir: Path) -> dict[str, int]:
    """Count the published and staged batches of each table in ``target_dir``."""
    return {
        table.name: len([*table.glob("batch=*"), *table.glob("_draft-*")])
        for table in target_dir.iterdir()
    }
