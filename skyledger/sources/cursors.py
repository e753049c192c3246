"""Export cursors that track each feed's high-water mark in the staging table."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.literals import literal_rows
from skyledger.sources.tables import Table

# Default cursor for a feed's first export.
INITIAL_CURSOR = datetime(1970, 1, 2)


class CursorStore(Protocol):
    """Interface for storing one cursor per feed."""

    def get(self, feed: str) -> datetime:
        """Return the latest version exported by the feed, or INITIAL_CURSOR."""

    def advance(self, feed: str, value: datetime) -> None:
        """Upsert the feed's cursor, leaving other feeds unchanged."""


def get_all_cursors(cursors_df: DataFrame) -> dict[str, datetime]:
    """Collect cursors by feed name. The table has one row per feed, regardless of data volume."""
    return dict(cursors_df.select("feed_name", "last_loaded_at").collect())


def get_cursor(cursors_df: DataFrame, feed: str) -> datetime:
    """Return the cursor for the exact feed name, or INITIAL_CURSOR if there is no match."""
    return get_all_cursors(cursors_df).get(feed, INITIAL_CURSOR)


class TableCursorStore:
    """Cursor store backed by a Parquet table with ``feed_name`` and ``last_loaded_at`` columns."""

    def __init__(self, table: Table):
        self.table = table

    def get(self, feed: str) -> datetime:
        return get_cursor(self.table.read(), feed)

    def advance(self, feed: str, value: datetime) -> None:
        new_cursor_df = literal_rows(
            self.table.spark, [(feed, value)], self.table.schema
        )
        is_other_feed = F.col("feed_name") != feed
        self.table.rewrite(
            None, lambda df: df.filter(is_other_feed).union(new_cursor_df)
        )
