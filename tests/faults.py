"""Fault injection for simulating a job crash at a chosen table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from reeltide.schemas import Table
from reeltide.sources.stored import StoredTable

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(table: Table, *, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a write to `table`, and assert that the block raises it."""

    def inject_failure(write):
        def write_or_fail(self: StoredTable, df) -> None:
            is_target = self.table.name == table.name
            if after_writing or not is_target:
                write(self, df)
            if is_target:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        for method_name in ("append", "overwrite", "replace_partitions"):
            patch.setattr(
                StoredTable,
                method_name,
                inject_failure(getattr(StoredTable, method_name)),
            )
        yield
