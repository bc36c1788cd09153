"""Ordering helpers for leaderboards, value lists and top-k lists.

Positions are computed without gathering a group in one task: rows are dealt
into ranges of the ordering, numbered within each range, and shifted by the
number of rows in earlier ranges (a small table of one count per range and
group). Top-k lists use ``orderBy().limit(k)``, which Spark plans as a bounded
``TakeOrderedAndProject`` per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def _order(metric: str, key: str, ascending: bool) -> list[Column]:
    m = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return [m, F.col(key).asc()]


def positions(df: DataFrame, order: list[Column], groups: list[str] | None = None,
              name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` within ``groups``.

    ``order`` holds expressions that sort ascending, NULLs first, and must be a
    total order (end it with a unique key). The rows of one group may span
    several ranges; no task holds more than its range. Nothing runs before the
    result is used.
    """
    groups = groups or []
    group_cols = [F.col(f"_row.row.{g}").alias(g) for g in groups]
    # The whole row travels in the sort key, so that numbering and counting read the same shuffle:
    # a metric computed twice could differ in its last digit.
    parts = [*[F.col(g) for g in groups], *order]
    rows = df.select(F.struct(F.struct(*[part.alias(f"k{i}") for i, part in enumerate(parts)]).alias("key"),
                              F.struct(*df.columns).alias("row")).alias("_row"))
    key = F.col("_row.key")
    # A sample by hash is the same however the rows are partitioned.
    bounds = (rows.select(key.alias("key")).orderBy(F.xxhash64("key")).limit(RANGES - 1)
              .agg(F.collect_list("key")).scalar())
    # Known not to be NULL, the range needs no filter before the join, which would split that shuffle in two.
    part = F.coalesce(F.size(F.filter("_bounds", lambda bound: bound < key)), F.lit(0))
    local = F.row_number().over(Window.partitionBy("_part", *groups).orderBy("_row"))
    numbered = (rows.withColumn("_bounds", bounds).select("_row", part.alias("_part"), *group_cols)
                .withColumn("_local", local))
    counts = numbered.groupBy("_part", *groups).agg(F.max("_local").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", *groups, F.coalesce(before, F.lit(0)).alias("_offset"))
    # At most one row per range and one more per group.
    out = numbered.join(F.broadcast(offsets), ["_part", *groups])
    return out.select((F.col("_offset") + F.col("_local")).cast("int").alias(name), "_row.row.*")


def rank_by(df: DataFrame, metric: str, key: str, ascending: bool = False,
            name: str = "position") -> DataFrame:
    """Add a 1-based position by ``metric`` (NULLs last), ties by ``key`` ascending.

    NaN counts as the largest number.
    """
    value = F.col(metric)
    by_metric = [value] if ascending else [~F.isnan(value), -value]
    return positions(df, [value.isNull(), *by_metric, F.col(key)], name=name)


def top_k(df: DataFrame, metric: str, key: str, k: int, name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``key``, ranked 1..k."""
    top = df.orderBy(*_order(metric, key, False)).limit(k)
    pos = F.row_number().over(Window.orderBy(*_order(metric, key, False)))
    return top.select(pos.cast("int").alias(name), *df.columns)
