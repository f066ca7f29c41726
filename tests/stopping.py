"""Fault injection helpers that simulate a cluster failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from riskloom.sources.batch_table import BatchTable


class Stopped(Exception):
    """Injected failure that aborts a job under test."""


def stop_before_writing(table: str) -> AbstractContextManager:
    """Fail the job just before it writes a batch to `table`, identified by its directory name."""
    return _inject_write_failure(table, after_writing=False)


def stop_after_writing(table: str) -> AbstractContextManager:
    """Fail the job after it writes a batch to `table`, but before it can record the write."""
    return _inject_write_failure(table, after_writing=True)


@contextmanager
def _inject_write_failure(name: str, after_writing: bool) -> Iterator[None]:
    original_write = BatchTable.write

    def failing_write(table: BatchTable, *args: object, **kwargs: object) -> None:
        is_target = table.path.endswith(f"/{name}")
        if after_writing or not is_target:
            original_write(table, *args, **kwargs)
        if is_target:
            raise Stopped

    with patch.object(BatchTable, "write", failing_write):
        yield
