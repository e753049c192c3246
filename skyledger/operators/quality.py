"""Data-quality checks that are all evaluated in one pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.errors import StepFailed
from skyledger.operators.grouping import summarize


@dataclass(frozen=True)
class Check:
    """A data-quality check that counts the rows matching the SQL predicate ``counts``.

    ``passes`` tests that count, ``{observed}``, against the row count, ``{total}``. A check
    with ``unique`` columns counts duplicate keys instead.
    """

    name: str
    counts: str = "true"
    passes: str = "{observed} = 0"
    unique: tuple[str, ...] = ()

    def verdict(self) -> str:
        """Return a SQL predicate on a ``count_violations`` row that is true if the check passed."""
        return f"({self.passes.format(observed=self.name, total='total')})"


def check_not_empty(name: str = "not_empty") -> Check:
    """Check that the table has at least one row."""
    return Check(name, passes="{observed} > 0")


def check_unique(name: str, keys: Sequence[str]) -> Check:
    """Check that keys are unique. Nulls compare equal, and each duplicated key is counted once."""
    return Check(name, unique=tuple(keys))


def check_not_null(name: str, columns: Sequence[str]) -> Check:
    """Check that none of the columns contain nulls."""
    return Check(name, " OR ".join(f"{column} IS NULL" for column in columns))


def check_null_ratio(name: str, column: str, percent: int) -> Check:
    """Check that strictly less than ``percent`` of the values are null. An empty table fails."""
    return Check(
        name, f"{column} IS NULL", f"{{observed}} * 100 < {{total}} * {percent}"
    )


def check_range(name: str, column: str, min_value: float, max_value: float) -> Check:
    """Check that non-null values are within the bounds. NaN fails, as Spark orders it highest."""
    return Check(name, f"{column} < {min_value} OR {column} > {max_value}")


def check_group_size(name: str, count_column: str, max_rows: int) -> Check:
    """Check that no row of a rollup aggregates more than ``max_rows`` input rows."""
    return Check(name, f"{count_column} > {max_rows}")


def check_length(name: str, column: str, max_length: int) -> Check:
    """Check that no string has more than ``max_length`` code points."""
    return Check(name, f"length({column}) > {max_length}")


def count_violations(
    rows: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group, with ``total`` and a count column named after each check.

    A uniqueness check needs a shuffle on its key, so each call supports only one.
    """
    count_exprs = {
        check.name: f"count_if({check.counts})" for check in checks if not check.unique
    }
    unique_checks = [check for check in checks if check.unique]
    if not unique_checks:
        return summarize(rows, by, total="count(*)", **count_exprs)
    if len(unique_checks) > 1:
        raise ValueError("only one uniqueness check can share a pass")
    keys = list(dict.fromkeys([*by, *unique_checks[0].unique]))
    key_counts = summarize(rows, keys, total="count(*)", **count_exprs)
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in ["total", *count_exprs]}
    return summarize(
        key_counts, by, **sum_exprs, **{unique_checks[0].name: "count_if(total > 1)"}
    )


def evaluate_checks(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Unpivot a ``count_violations`` row into rows of check_name, observed, total and passed."""
    stack_args = ", ".join(
        f"'{check.name}', {check.name}, total, {check.verdict()}" for check in checks
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, observed, total, passed)"
    )


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, without raising on failed checks."""
    return evaluate_checks(count_violations(rows, checks), checks)


def enforce_checks(report: DataFrame) -> int:
    """Return the checked table's row count, or raise StepFailed listing every failed check."""
    results = report.collect()
    failures = [
        f"{row.check_name} ({row.observed})" for row in results if not row.passed
    ]
    if failures:
        raise StepFailed(f"failed checks: {', '.join(failures)}", rows=results[0].total)
    return results[0].total
