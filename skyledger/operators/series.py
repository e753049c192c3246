"""Skew-safe window functions over series that may be too large for one task.

A standard window sends all rows of a key to one task. ``SegmentedSeries`` splits a hot key into
consecutive segments, as a range partitioner would, evaluates the window within each segment, and
then propagates one summary per segment across the boundaries. The result equals that of a standard
window, which is used directly when there are no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize

# Session config: the mean number of distinct positions per segment.
SEGMENT_ROWS_CONF_KEY = "spark.skyledger.series.segmentRows"
DEFAULT_SEGMENT_ROWS = 16_384

# Limit across all keys; beyond it segments grow. It bounds both broadcasts in this module.
MAX_SPLIT_POINTS = 65_536

# A key with fewer sampled split points than this is small enough for one task.
MIN_SPLIT_POINTS = 8

# Segment index: the number of split points at or before a row; null for keys that are not split.
SEGMENT_COLUMN = "_segment"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over a series. Create one with the factory functions below."""

    function: str
    value: str
    frame_end: str | None = None
    backwards: bool = False

    def over(
        self,
        value: str,
        keys: Sequence[str],
        order: Sequence[str],
        frame_end: str | None,
    ) -> str:
        direction = " DESC" if self.backwards else ""
        ordering = ", ".join(f"{name}{direction}" for name in order)
        frame = (
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}" if frame_end else ""
        )
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {ordering}{frame}"
        return f"{self.function}({value}) OVER ({window})"


def lag_row(*columns: str) -> WindowFunction:
    """Select these columns from the previous row as a struct; null on the first row."""
    return WindowFunction("lag", f"struct({', '.join(columns)})")


def lead_row(*columns: str) -> WindowFunction:
    """Select these columns from the next row as a struct; null on the last row."""
    return WindowFunction("lead", f"struct({', '.join(columns)})")


def running_agg(function: str, value: str) -> WindowFunction:
    """Compute the 'sum', 'min' or 'max' of ``value`` up to and including the row's position."""
    return WindowFunction(function, value, "CURRENT ROW")


def preceding_agg(function: str, value: str) -> WindowFunction:
    """Compute 'sum', 'min' or 'max' over strictly earlier positions. Needs one integer sort key."""
    return WindowFunction(function, value, "1 PRECEDING")


def following_agg(function: str, value: str) -> WindowFunction:
    """Compute 'sum', 'min' or 'max' over strictly later positions. Needs one integer sort key."""
    return WindowFunction(function, value, "1 PRECEDING", backwards=True)


def series_agg(function: str, value: str) -> WindowFunction:
    """Compute the 'sum', 'min' or 'max' of ``value`` over the whole series."""
    return WindowFunction(function, value, "UNBOUNDED FOLLOWING")


def combine_aggregates(function: str, left: str, right: str) -> str:
    """Build a SQL expression that merges two partial results, either of which may be null."""
    merge_exprs = {
        "sum": f"{left} + {right}",
        "min": f"least({left}, {right})",
        "max": f"greatest({left}, {right})",
    }
    return f"coalesce({merge_exprs.get(function, left)}, {left}, {right})"


class SegmentedSeries:
    """Rows partitioned by ``keys`` and sorted by ``order``, with hot keys split into segments.

    Split points are sampled in one pass over ``positions``, which needs only the key and order
    columns. Duplicates in it have no effect, so pass the raw table rather than an expensive result.
    Rows at the same position always share a segment, so collapse duplicates before calling
    ``scan``. Sampling is skipped if ``longest``, a known upper bound on the rows per key, rules
    out hot keys.
    """

    def __init__(
        self,
        positions: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        longest: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._position = f"struct({', '.join(order)})"
        self._cuts = None
        conf = positions.sparkSession.conf
        segment_rows = int(conf.get(SEGMENT_ROWS_CONF_KEY, str(DEFAULT_SEGMENT_ROWS)))
        if longest is None or longest > MIN_SPLIT_POINTS * segment_rows:
            split_points = self._draw_cuts(positions, segment_rows)
            arrow_table = split_points.toArrow()
            self._most_cuts = max(map(len, arrow_table["_cuts"]), default=0)
            if self._most_cuts:
                self._cuts = positions.sparkSession.createDataFrame(
                    arrow_table, split_points.schema
                )

    @property
    def is_split(self) -> bool:
        """Whether any key was large enough to be split."""
        return self._cuts is not None

    def segment(self, rows: DataFrame) -> DataFrame:
        """Assign rows to segments so that consecutive ``scan`` calls share one shuffle.

        This may add ``SEGMENT_COLUMN``; drop it from the final result.
        """
        if not self.is_split or SEGMENT_COLUMN in rows.columns:
            return rows
        return self._with_segments(rows)

    def scan(self, rows: DataFrame, /, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per named window function. The rows of hot keys are computed twice."""
        if not self.is_split:
            window_exprs = (
                f"{self._within(func, self.keys)} AS {name}"
                for name, func in window_funcs.items()
            )
            return rows.selectExpr("*", *window_exprs)
        segmented = self.segment(rows)
        segment_keys = [*self.keys, SEGMENT_COLUMN]
        joined = _look_up(
            segmented, materialize(self._carried(segmented, window_funcs)), segment_keys
        )
        segment_exprs = (
            f"{self._within(func, segment_keys)} AS {name}"
            for name, func in window_funcs.items()
        )
        merge_exprs = (
            (
                f"coalesce(_carried_{name}, {name}) AS {name}"
                if func.frame_end == "UNBOUNDED FOLLOWING"
                else f"{combine_aggregates(func.function, name, f'_carried_{name}')} AS {name}"
            )
            for name, func in window_funcs.items()
        )
        return joined.selectExpr("*", *segment_exprs).selectExpr(
            *rows.columns, *merge_exprs
        )

    def number_runs(
        self, rows: DataFrame, lag_columns: Sequence[str], same_run_condition: str
    ) -> DataFrame:
        """Add ``run_no``, which starts at 1 and increments when ``same_run_condition`` is not true.

        The condition can reference the previous row's ``lag_columns`` as the struct ``before``.
        """
        with_previous = self.scan(self.segment(rows), before=lag_row(*lag_columns))
        numbered = self.scan(
            with_previous, run_no=running_agg("sum", f"IF({same_run_condition}, 0, 1)")
        )
        return numbered.drop("before", SEGMENT_COLUMN)

    def order_statistics(
        self, histogram: DataFrame, weight: str, /, **ranks: str
    ) -> DataFrame:
        """Compute exact order statistics of a single order column, with frequencies in ``weight``.

        Each rank is a 1-based SQL expression in terms of ``n``, the number of values for the key.
        Returns the rows with ``n`` and one column per rank, which holds the value on the row
        covering that rank and null elsewhere, so it can be aggregated with ``max`` by key.
        """
        (value,) = self.order
        ranked = self.scan(
            histogram, _upto=running_agg("sum", weight), n=series_agg("sum", weight)
        )
        statistic_exprs = (
            f"IF(_upto - {weight} < {rank} AND {rank} <= _upto, {value}, NULL) AS {name}"
            for name, rank in ranks.items()
        )
        return ranked.selectExpr("* EXCEPT (_upto)", *statistic_exprs)

    def _within(self, func: WindowFunction, keys: Sequence[str]) -> str:
        return func.over(func.value, keys, self.order, func.frame_end)

    def _draw_cuts(self, positions: DataFrame, segment_rows: int) -> DataFrame:
        """Sample sorted split points per hot key: the positions with the table's lowest hashes."""
        hash_expr = (
            f"shiftrightunsigned(xxhash64({', '.join(self.keys + self.order)}), 2)"
        )
        sampled = (
            positions.selectExpr(
                *self.keys, f"{self._position} AS _cut", f"{hash_expr} AS _draw"
            )
            .filter(f"_draw < {2**62 // segment_rows}")
            .distinct()
            .orderBy("_draw")
            .limit(MAX_SPLIT_POINTS)
        )
        split_points = summarize(
            sampled, self.keys, _cuts="sort_array(collect_list(_cut))"
        )
        return split_points.filter(f"size(_cuts) >= {MIN_SPLIT_POINTS}")

    def _with_segments(self, rows: DataFrame) -> DataFrame:
        segmented = _look_up(rows, self._cuts, self.keys)
        segmented = segmented.withColumn(
            SEGMENT_COLUMN, F.expr("IF(_cuts IS NULL, NULL, 0)")
        )
        # An unrolled binary search stays in codegen, which avoids copying the split points per row.
        for power in reversed(range(self._most_cuts.bit_length())):
            reached_split = (
                f"get(_cuts, {SEGMENT_COLUMN} + {2**power - 1}) <= {self._position}"
            )
            segmented = segmented.withColumn(
                SEGMENT_COLUMN,
                F.expr(f"{SEGMENT_COLUMN} + IF({reached_split}, {2**power}, 0)"),
            )
        return segmented.drop("_cuts")

    def _carried(
        self, segmented: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """For each segment of a hot key, compute the partial results from its other segments."""
        summary_exprs, carryover_exprs = {}, []
        for name, func in window_funcs.items():
            if func.frame_end is None:
                boundary_agg = "max_by" if func.function == "lag" else "min_by"
                summary_exprs[name] = f"{boundary_agg}({func.value}, {self._position})"
            else:
                summary_exprs[name] = f"{func.function}({func.value})"
            frame_end = (
                "1 PRECEDING" if func.frame_end == "CURRENT ROW" else func.frame_end
            )
            carryover_exprs.append(
                f"{func.over(name, self.keys, [SEGMENT_COLUMN], frame_end)} AS _carried_{name}"
            )
        segment_keys = [*self.keys, SEGMENT_COLUMN]
        # Spark pushes a semi join down to the source, so the other keys' rows are dropped early.
        hot_key_rows = _look_up(
            segmented, self._cuts.drop("_cuts"), self.keys, "left_semi"
        )
        segment_summaries = summarize(hot_key_rows, segment_keys, **summary_exprs)
        return segment_summaries.selectExpr(*segment_keys, *carryover_exprs)


def _look_up(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe broadcast join to a lookup table whose size is bounded by MAX_SPLIT_POINTS."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    broadcast_lookup = F.broadcast(lookup.withColumnsRenamed(aliases))
    return rows.join(broadcast_lookup, join_condition, how).drop(*aliases.values())
