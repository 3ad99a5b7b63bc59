"""Mergeable counts, means and standard deviations that roll up to coarser groups without rescanning the data.

A *partial aggregate* is a row ``(_n, _mean, _m2, _low, _high)`` that summarises a set of values; ``_m2`` is their sum
of squared deviations. Merging follows Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

_PARTIAL_AGG_EXPRS = (
    "count(_value) AS _n",
    "avg(_value) AS _mean",
    "var_pop(_value) * count(_value) AS _m2",
    "min(_value) AS _low",
    "max(_value) AS _high",
)
_MERGE_AGG_EXPRS = {
    "n_values": "sum(_n)",
    "lowest": "min(_low)",
    "highest": "max(_high)",
    "_shift": "sum(_n * (_mean - _pivot))",
    "_squares": "sum(_m2 + _n * pow(_mean - _pivot, 2))",
}
_FINAL_STAT_EXPRS = {
    "n_values": "coalesce(n_values, 0)",
    "mu": "if(lowest < highest, _pivot + _shift / n_values, lowest)",
    "sigma": """CASE
        WHEN lowest < highest THEN sqrt(greatest(_squares - _shift * _shift / n_values, 0) / (n_values - 1))
        WHEN n_values > 1 THEN 0 END""",
}


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``(keys..., column_name, _value)``, dropping null values."""
    return df.unpivot(list(keys), list(columns), "column_name", "_value").where(
        col("_value").isNotNull()
    )


def moments(value: Column | str) -> list[Column]:
    """Build the aggregates ``n_values``, ``mu`` and ``sigma`` (sample standard deviation, null below two values).

    Constant groups are detected by comparing min and max, because merging partitions adds floating-point error to
    their standard deviation.
    """
    has_variance = F.min(value) < F.max(value)
    return [
        count(value).alias("n_values"),
        when(has_variance, avg(value)).otherwise(F.min(value)).alias("mu"),
        when(has_variance, stddev_samp(value))
        .when(count(value) > 1, 0.0)
        .alias("sigma"),
    ]


def partial_moments() -> list[Column]:
    """Build the expressions that reduce a group's ``_value`` column to one partial aggregate."""
    return [F.expr(expr) for expr in _PARTIAL_AGG_EXPRS]


def merge_partial_moments(
    partials_df: DataFrame, centre: Column, window: WindowSpec | None = None
) -> DataFrame:
    """Merge partial aggregates into one row of ``n_values``, ``mu``, ``sigma``, ``lowest`` and ``highest``.

    If ``window`` is given, each row instead gets these statistics over its window frame. Squared deviations are taken
    from ``centre``, which can be any constant near the mean, to avoid catastrophic cancellation.
    """
    df = partials_df.withColumn("_pivot", centre)
    if window is None:
        totals_df = df.groupBy("_pivot").agg(
            *(F.expr(expr).alias(name) for name, expr in _MERGE_AGG_EXPRS.items())
        )
    else:
        totals_df = df.withColumns(
            {name: F.expr(expr).over(window) for name, expr in _MERGE_AGG_EXPRS.items()}
        )
    stats_df = totals_df.withColumns(
        {name: F.expr(expr) for name, expr in _FINAL_STAT_EXPRS.items()}
    )
    return stats_df.drop("_pivot", "_shift", "_squares")
