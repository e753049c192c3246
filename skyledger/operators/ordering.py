"""Global sorting and row numbering without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def sort_with_row_numbers(
    rows: DataFrame, order: Sequence[str], row_number_col: str
) -> DataFrame:
    """Sort rows and prepend a column of consecutive row numbers starting at 1.

    The sorted partitions are checkpointed so that a retried task sees the same rows. Only one count
    per partition is collected. Writing the result directly produces files in sort order.
    """
    sorted_rows = checkpoint(rows.orderBy(*order))
    sizes = dict(sorted_rows.groupBy(F.spark_partition_id()).count().collect())
    counts = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    partition_offsets = ", ".join(
        f"{offset}L" for offset in accumulate(counts, initial=1)
    )
    row_index = f"monotonically_increasing_id() & {2**_ROW_INDEX_BITS - 1}"
    return sorted_rows.selectExpr(
        f"array({partition_offsets})[spark_partition_id()] + ({row_index}) AS {row_number_col}",
        "*",
    )
