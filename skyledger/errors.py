"""Exceptions for expected job failures."""


class StepFailed(Exception):
    """A step rejected its input or failed a check. Retrying it on the same data will not help.

    ``rows`` is the row count of the step's output table, if it was written before the failure.
    """

    def __init__(self, message: str, rows: int | None = None):
        super().__init__(message)
        self.rows = rows
