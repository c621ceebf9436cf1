"""Summary-statistic aggregate expressions.

All statistics are algebraic or use Spark's exact percentile aggregate, so a
group by the user key keeps map-side partial aggregation: a user holding a large
share of the rows is reduced per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_STATS = ("min", "max", "range", "mean", "median", "std")
GAP_STATS = ("min", "max", "mean", "median", "std", "sum")


def _stat(name: str, v: Column) -> Column:
    if name == "min":
        return F.min(v)
    if name == "max":
        return F.max(v)
    if name == "range":
        return F.max(v) - F.min(v)
    if name == "mean":
        return F.avg(v)
    if name == "median":
        return F.median(v)
    if name == "std":
        return F.stddev_samp(v)
    if name == "sum":
        return F.sum(v)
    if name == "count":
        return F.count(v)
    raise ValueError(f"unknown statistic {name!r}")


def summary_stats(value: Column, prefix: str, stats=TIME_STATS, median_of: Column | None = None,
                  middle: Column | None = None) -> list[Column]:
    """Named statistics of `value` as DOUBLE, skipping NULLs.

    mean, exact median (mean of the two middle values for even counts) and the
    sample standard deviation (NULL for a single value). `median_of` is a column
    with the same median and fewer distinct values, which the median reads instead.
    `middle` is a column with the middle one or two values alone; their mean is
    the median, and no list of values has to be kept.
    """
    v = value.cast("double")
    m = v if median_of is None else median_of.cast("double")
    found = {s: _stat(s, m if s == "median" else v) for s in stats if s != "median" or middle is None}
    return [(found[s] if s in found else F.avg(middle)).cast("double").alias(f"{prefix}_{s}") for s in stats]


def gap_stats(value: Column, prefix: str = "gap") -> list[Column]:
    """min, max, mean, median, std and sum of `value` as DOUBLE."""
    return summary_stats(value, prefix, GAP_STATS)


def median_of_columns(columns: list[str]) -> Column:
    """Median of a row's non-NULL values in these columns, as DOUBLE."""
    values = F.array_sort(F.array_compact(F.array(*columns)))
    count = F.size(values)
    middle = [F.get(values, F.floor((count + i) / 2).cast("int")).cast("double") for i in (-1, 0)]
    return (middle[0] + middle[1]) / 2
