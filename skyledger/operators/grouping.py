"""Per-key operations. All aggregates use map-side partial aggregation before the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates; both are given as SQL expressions."""
    columns = [
        F.expr(f"{expression} AS `{name}`") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*columns)


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Return the same rows with their partitioning hidden, to enable skew join optimization.

    Spark only splits hot keys on the other side of a join if both sides are shuffled for it.
    """
    return aggregated.selectExpr("inline(array(struct(*)))")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, breaking ties on the other columns left to right.

    Null sorts lowest and NaN highest. Because every column is compared, the result is independent
    of row order, and merging per-batch results is equivalent to a single pass over all batches.
    """
    columns = rows.columns
    sort_cols = [
        *order,
        *(name for name in columns if name not in keys and name not in order),
    ]
    latest = summarize(rows, keys, _best=f"max(struct({', '.join(sort_cols)}))")
    return latest.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in columns)
    )


def prefilter_latest_candidates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep only the latest rows per key by ``order`` within each Arrow batch.

    All candidates for a key's latest row are kept, including ties; null sorts lowest, NaN highest.
    Use this before an expensive tie-break. It needs no shuffle, and each task holds one batch at a
    time regardless of input size. The ``keys`` and ``order`` columns must not be nested.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = np.zeros(len(batch), np.int64)
            is_candidate = np.ones(len(batch), bool)
            for name in keys:
                codes = (
                    batch[name]
                    .dictionary_encode(null_encoding="encode")
                    .indices.to_numpy()
                )
                _, group_ids = np.unique(
                    group_ids * len(batch) + codes, return_inverse=True
                )
            for name in order:
                rank_mask = is_candidate & batch[name].is_valid().to_numpy(
                    zero_copy_only=False
                )
                ranks = pc.rank(batch[name], tiebreaker="dense").to_numpy() * rank_mask
                max_ranks = np.zeros_like(ranks)
                np.maximum.at(max_ranks, group_ids, ranks)
                is_candidate &= ranks == max_ranks[group_ids]
            yield batch.filter(is_candidate)

    return rows.mapInArrow(filter_batches, rows.schema)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Nulls compare as equal."""
    return summarize(rows, keys, copies="count(*)").filter("copies > 1")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys``, using a null-safe semi join on all its columns."""
    return _filter_by_keys(rows, keys, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``, using a null-safe anti join on all its columns."""
    return _filter_by_keys(rows, keys, "left_anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(f"{name} <=> _key_{name}" for name in keys.columns)
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), F.expr(condition), how
    )
