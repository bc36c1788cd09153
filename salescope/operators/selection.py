"""Report selections: period and dimension filters, facet values, period bounds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.ranking import positions


def _month_start(month: str) -> Column:
    year, mon = (int(p) for p in month.split("-"))
    return ntz_literal(datetime(year, mon, 1))


def _next_month_start(month: str) -> Column:
    year, mon = (int(p) for p in month.split("-"))
    return ntz_literal(datetime(year + (mon == 12), 1 if mon == 12 else mon + 1, 1))


def ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not pass through any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def filter_period(df: DataFrame, start: str | None = None, end: str | None = None,
                  ts_col: str | None = None, month_col: str | None = None) -> DataFrame:
    """Keep rows whose month lies in ``[start, end]`` ('YYYY-MM', inclusive).

    With ``ts_col`` the bounds become a timestamp range on the raw column, so
    the predicate reaches the Parquet scan; with ``month_col`` the 'YYYY-MM'
    text is compared. Given both (a table partitioned by month), both
    predicates apply: the month prunes partitions, the timestamp row groups.
    ``None`` leaves that side open. Rows without a month come after every month,
    so they stay only while ``end`` is open.
    """
    if start is None and end is None:
        return df
    if ts_col is not None and month_col is not None:
        df = filter_period(df, start, end, month_col=month_col)
    if ts_col is not None:
        value = F.col(ts_col)
        begins = value >= _month_start(start) if start is not None else None
        ends = value < _next_month_start(end) if end is not None else None
    else:
        value = F.col(month_col)
        begins = value >= F.lit(start) if start is not None else None
        ends = value <= F.lit(end) if end is not None else None
    if ends is None:
        return df.filter(value.isNull() | begins)
    return df.filter(ends if begins is None else begins & ends)


def filter_equals(df: DataFrame, **equals: str | None) -> DataFrame:
    """AND of exact equalities; a ``None`` value means "all" and adds no predicate."""
    for column, value in equals.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def facet_values(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sorted distinct non-NULL values of each filter column.

    ``sources`` maps a facet name to ``(frame, column)``. Each facet is a
    ``distinct`` (partial aggregation before the shuffle); positions are
    computed range-partitioned, so a facet with very many values (campaign
    tracking strings) is not ranked in a single task.
    """
    parts = []
    for facet, (frame, column) in sources.items():
        parts.append(frame.select(F.lit(facet).alias("facet"),
                                  F.col(column).cast("string").alias("value"))
                     .filter(F.col("value").isNotNull()).distinct())
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return positions(out, [F.col("value")], groups=["facet"]) \
        .select("facet", "value", "position")


def period_bounds(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """First and last non-NULL month text of each report's month column."""
    parts = []
    for report, (frame, column) in sources.items():
        parts.append(frame.agg(F.min(column).alias("first_month"),
                               F.max(column).alias("last_month"))
                     .select(F.lit(report).alias("report"), "first_month", "last_month"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
