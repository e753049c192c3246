"""Upsert strategies. They differ in when a target row is updated; none of them deletes rows.

An update replaces the entire row, including with null values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.operators.grouping import latest_per_key, summarize
from skyledger.operators.series import SegmentedSeries, lag_row


def merge_if_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Insert new keys, and update a target row only if the source version is strictly newer.

    ``source`` must have one row per key and is read twice. Target rows with duplicate keys are
    compared independently, a null version on either side keeps the target row, and null keys never
    match. A left join and an anti join are used instead of a full outer join, because adaptive
    query execution cannot split skewed keys in a full outer join.
    """
    values = [name for name in target.columns if name not in keys]
    incoming = source.selectExpr(*keys, f"struct({', '.join(values)}) AS _new")
    is_newer = f"_new.{version} > {version}"
    updated = target.join(incoming, list(keys), "left").selectExpr(
        *keys, *(f"IF({is_newer}, _new.{name}, {name}) AS {name}" for name in values)
    )
    inserted = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return updated.unionByName(inserted).select(*target.columns)


def effective_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the source rows that ``merge_if_newer`` would apply as inserts or updates."""
    target_stats = summarize(target, keys, _oldest=f"min({version})", _rows="count(*)")
    joined = source.join(target_stats, list(keys), "left")
    return joined.filter(f"_rows IS NULL OR {version} > _oldest").select(
        *source.columns
    )


def merge_greatest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Keep the greatest row per key across both inputs, so batch order does not affect the result.

    With ``in_ranges``, the single shuffle range-partitions by key, and both inputs are read twice.
    """
    combined = target.unionByName(source)
    return latest_per_key(
        combined.repartitionByRange(*keys) if in_ranges else combined, keys, order
    )


def upsert_with_timestamp(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    timestamp_col: str,
    now: str,
) -> DataFrame:
    """Upsert (last write wins), setting ``timestamp_col`` to ``now`` only on new or changed rows.

    Both inputs must have one row per key, which rules out key skew.
    """
    existing = target.selectExpr(
        *keys, f"struct({', '.join(values)}) AS _old", timestamp_col
    )
    incoming = source.selectExpr(*keys, f"struct({', '.join(values)}) AS _new")
    merged = existing.join(incoming, list(keys), "full_outer").selectExpr(
        *keys,
        "coalesce(_new, _old) AS _values",
        f"IF(_new IS NULL OR _new <=> _old, {timestamp_col}, {now}) AS {timestamp_col}",
    )
    return merged.select(*keys, "_values.*", timestamp_col)


def upsert_in_order(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert multiple rows per key as if applied sequentially in ``order``, skipping no-op updates.

    Each key keeps the last row, existing or incoming, whose ``values`` differ from the previous
    row's. Its other columns, such as an audit timestamp, therefore reflect the last actual change.
    ``target`` must have one row per key. ``updates`` must contain the ``order`` columns, be unique
    on ``keys`` plus ``order``, and is read twice; ``target`` columns it lacks are written as null.
    """
    sort_cols = ["_is_write", *order]
    updates = updates.selectExpr("*", "true AS _is_write")
    existing = target.selectExpr("*", "false AS _is_write")
    history = updates.unionByName(existing, allowMissingColumns=True)
    changes = drop_unchanged(history, SegmentedSeries(updates, keys, sort_cols), values)
    return latest_per_key(changes, keys, sort_cols).select(*target.columns)


def drop_unchanged(
    rows: DataFrame, series: SegmentedSeries, values: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``values`` all match the previous row's, using null-safe equality."""
    lagged = series.scan(rows, _before=lag_row(*values))
    return lagged.filter(f"NOT (_before <=> struct({', '.join(values)}))").drop(
        "_before"
    )
