"""Exact sums and means that are independent of row order and partitioning.

The mean of one-decimal readings often falls exactly on a rounding tie, where floating-point
summation order determines the result. To avoid this, each value is rounded to six decimals and
split into millionths and 24-bit limbs of its integer part, all of which are summed as integers.
A typical reading needs one limb, and the largest double needs 43. ``_band`` holds the limb index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.numbers import finite_or_null, round_measure
from skyledger.operators.grouping import summarize

_LIMB_BITS = 24
_LIMB_BASE = 2**_LIMB_BITS


@dataclass(frozen=True)
class ExactAggregate:
    """Sum or ``mean`` of the finite values, rounded half away from zero; null if there are none."""

    value: str
    decimals: int
    mean: bool = False


def summarize_exactly(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: ExactAggregate | str
) -> DataFrame:
    """Like ``summarize``, but each aggregate may also be an ``ExactAggregate``."""
    exact_aggs = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, ExactAggregate)
    }
    sql_aggs = {name: agg for name, agg in aggregates.items() if name not in exact_aggs}
    value_exprs = (
        f"{finite_or_null(agg.value)} AS _{name}" for name, agg in exact_aggs.items()
    )
    max_abs = f"greatest(1, {', '.join(f'abs(_{name})' for name in exact_aggs)})"
    limb_indices = (
        f"explode(sequence(0, int(log2({max_abs}) + 1) DIV {_LIMB_BITS})) AS _band"
    )
    exploded = rows.selectExpr("*", *value_exprs).selectExpr("*", limb_indices)
    per_limb = summarize(
        exploded,
        [*keys, "_band"],
        **sql_aggs,
        **{n: _parts(f"_{n}") for n in exact_aggs},
    )
    key_names = per_limb.columns[: len(keys)]
    per_key = summarize(
        per_limb,
        key_names,
        # Every input row contributes to limb 0.
        **{name: f"max({name}) FILTER (WHERE _band = 0)" for name in sql_aggs},
        _bands=f"sort_array(collect_list(struct(_band, {', '.join(exact_aggs)})), false)",
    )
    results = {
        name: f"{_combine_limbs(f'_bands.{name}', exact_aggs[name])} AS {name}"
        for name in exact_aggs
    }
    return per_key.selectExpr(
        *key_names, *(results.get(name, name) for name in aggregates)
    )


def _parts(value: str) -> str:
    return f"""struct(
        sum(bigint(rint({value}) / pow({_LIMB_BASE}, _band) % {_LIMB_BASE})) AS wholes,
        sum(bigint(rint(({round_measure(value, 6)} - rint({value})) * 1e6))) AS millionths,
        count({value}) AS count)"""


def _combine_limbs(limbs: str, agg: ExactAggregate) -> str:
    """Build SQL that combines the limbs, most significant first, then divides and rounds."""
    lowest_limb = f"element_at({limbs}, -1)"
    limb_sums = f"array_compact({limbs}.wholes)"
    divisor = f"greatest({lowest_limb}.count, 1)" if agg.mean else "1"
    merge_lambda = f"(sum, band) -> try_add(try_multiply(sum, {_LIMB_BASE}), band)"
    integer_sum = f"aggregate({limb_sums}, CAST(0 AS DECIMAL(38, 0)), {merge_lambda})"
    total = f"try_add(try_multiply({integer_sum}, 1000000), {lowest_limb}.millionths)"
    quotient = f"try_divide({total} - {total} % {divisor}, {divisor}) * 0.000001BD"
    # On overflow past 38 digits, combine the limbs as a double, which has no decimals to round.
    fallback = f"aggregate({limb_sums}, 0D, (sum, band) -> sum * {_LIMB_BASE} + band / {divisor})"
    rounded = f"coalesce(double(round({quotient}, {agg.decimals})), {fallback})"
    return f"IF({lowest_limb}.count > 0, {rounded}, NULL)"
