"""Spark SQL expression builders for numeric values."""


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Evaluates to null for null input."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def non_negative_or_null(value: str) -> str:
    """Replace negative, NaN and infinite values with null."""
    return f"IF({value} >= 0 AND {is_finite(value)}, {value}, NULL)"


def is_positive(value: str) -> str:
    """Check that the value is finite and greater than zero."""
    return f"({value} > 0 AND {is_finite(value)})"


def floor_div(value: str, divisor: int) -> str:
    """Perform integer division, rounding toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) DIV {divisor})"


def ceil_div(value: str, divisor: int) -> str:
    """Perform integer division, rounding toward positive infinity."""
    return floor_div(f"({value}) + {divisor - 1}", divisor)


def round_measure(value: str, decimals: int) -> str:
    """Round half away from zero, using Spark's slow decimal ``round`` only near ties or for huge values."""
    scaled = f"({value}) * 1e{decimals}"
    can_use_rint = f"abs({scaled} - rint({scaled})) < 0.49 AND abs({scaled}) < 1e13"
    return f"IF({can_use_rint}, rint({scaled}) / 1e{decimals} + 0, round({value}, {decimals}))"
