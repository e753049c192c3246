"""Lightweight state persisted between runs as numbered JSON files."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from skyledger.sources.files import Folder


class Journal:
    """Append-only log of JSON files numbered from 1, so a crash cannot corrupt earlier state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Uses exponential search to avoid a full listing."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has(number)
        )

    def read(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        number = self.last_number()
        return json.loads(self._folder.read_text(_file_name(number))) if number else {}

    def add(self, entry: dict) -> None:
        """Append an entry."""
        name = _file_name(self.last_number() + 1)
        self._folder.write_text(name, json.dumps(entry, sort_keys=True))

    def _has(self, number: int) -> bool:
        return self._folder.exists(_file_name(number))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
