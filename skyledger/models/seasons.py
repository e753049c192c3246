"""Per-city seasonal normals: an annual harmonic fitted to daily mean temperatures."""

from pyspark.sql import DataFrame

from skyledger.operators.grouping import summarize
from skyledger.weather import TEMPERATURE

YEAR_DAYS = 365.25

_ANGLE = f"2 * pi() * unix_date(obs_date) / {YEAR_DAYS}D"


def fit_seasons(serving: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit ``level_c + cos_c * cos(a) + sin_c * sin(a)`` by least squares, with annual phase ``a``.

    Each city has one row per day, which bounds its window size. Fitting with window functions gives
    the residuals without a second shuffle and keeps them accurate even for a near-perfect fit.
    """
    daily = serving.filter(TEMPERATURE.holds("avg_temp_c")).selectExpr(
        "city", f"cos({_ANGLE}) AS c", f"sin({_ANGLE}) AS s", "avg_temp_c AS t"
    )
    city_window = "OVER (PARTITION BY city)"
    moments = daily.selectExpr(
        "*",
        f"count(*) {city_window} AS day_count",
        *(f"avg({x}) {city_window} AS mean_{x}" for x in "cst"),
        *(
            f"covar_pop({x}, {y}) {city_window} AS {x}{y}"
            for x, y in ("cc", "cs", "ss", "ct", "st")
        ),
    )
    fitted = (
        moments.filter(f"day_count >= {min_days}")
        .selectExpr(
            "*",
            "try_divide(ct * ss - st * cs, cc * ss - cs * cs) AS cos_c",
            "try_divide(st * cc - ct * cs, cc * ss - cs * cs) AS sin_c",
        )
        .selectExpr("*", "mean_t - cos_c * mean_c - sin_c * mean_s AS level_c")
    )
    return summarize(
        fitted,
        ["city"],
        **{name: f"max({name})" for name in ("day_count", "level_c", "cos_c", "sin_c")},
        rmse_c="sqrt(avg(pow(t - level_c - cos_c * c - sin_c * s, 2)))",
    )
