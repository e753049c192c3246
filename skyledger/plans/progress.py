"""Progress tracking for steps that process a partitioned table incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager

from skyledger.sources.journal import Journal
from skyledger.sources.tables import Table


@contextmanager
def pending_partitions(source: Table, memory: Journal) -> Iterator[set[str]]:
    """Yield the partitions written since the last successful run; commit progress on success."""
    current = source.locations()
    processed = memory.read()
    pending = {
        name for name, folder in current.items() if processed.get(name) != folder
    }
    yield pending
    if pending:
        memory.add(current)
