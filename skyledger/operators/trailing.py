"""Trailing window aggregates whose cost does not grow with the number of rows per window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.numbers import floor_div
from skyledger.functions.times import epoch_micros
from skyledger.operators.series import (
    SegmentedSeries,
    combine_aggregates,
    following_agg,
    running_agg,
)


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_micros: int,
    aggregates: Mapping[str, tuple[str, str]],
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates over a window of ``window_micros`` microseconds ending at each row.

    ``aggregates`` maps column names to a function, 'sum', 'min' or 'max', and a SQL expression.
    ``positions`` may be a cheaper table with the same keys and timestamps; see ``SegmentedSeries``.

    Spark's sliding frame re-aggregates the whole window for every row. Here time is bucketed into
    blocks of the window length, so a window is a suffix of one block plus a prefix of the next.
    Each row is replicated into the next block, and two running aggregates compute both parts.
    """

    def explode_into_blocks(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(false, true)) AS _is_copy").selectExpr(
            "*",
            f"{floor_div(epoch_micros(time_column), window_micros)} + int(_is_copy) AS _block",
            f"pmod({epoch_micros(time_column)}, {window_micros}) AS _offset",
        )

    window_funcs, result_exprs = {}, []
    for name, (function, value) in aggregates.items():
        window_funcs[f"_start_{name}"] = running_agg(
            function, f"IF(_is_copy, NULL, {value})"
        )
        window_funcs[f"_end_{name}"] = following_agg(
            function, f"IF(_is_copy, {value}, NULL)"
        )
        result_exprs.append(
            f"{combine_aggregates(function, f'_start_{name}', f'_end_{name}')} AS {name}"
        )
    positions = rows if positions is None else positions
    block_series = SegmentedSeries(
        explode_into_blocks(positions), [*keys, "_block"], ["_offset"]
    )
    partial_aggs = block_series.scan(explode_into_blocks(rows), **window_funcs).filter(
        "NOT _is_copy"
    )
    return partial_aggs.selectExpr(*rows.columns, *result_exprs)
