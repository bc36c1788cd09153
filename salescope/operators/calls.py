"""Call operators: volume, duration classes, time profile and manager activity.

Inputs are curated calls (``salescope.sources.curate_calls``): start time
parsed, calendar parts derived, repeats of a re-exported call kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import round_half_even
from salescope.operators.ranking import rank_by

# A call of at least this many seconds counts as a real conversation.
MEANINGFUL_SECONDS = 3
# Calls under this many seconds are short (overlaps the meaningful class).
SHORT_SECONDS = 5
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _meaningful():
    return F.coalesce(F.col("duration_s") >= MEANINGFUL_SECONDS, F.lit(False))


def filter_call_duration(calls: DataFrame, mode: str = "all") -> DataFrame:
    """``all``, ``meaningful`` (>= 3 s) or ``short`` (< 5 s); NULL durations
    drop out of the two classes."""
    if mode == "all":
        return calls
    if mode == "meaningful":
        return calls.filter(F.col("duration_s") >= MEANINGFUL_SECONDS)
    if mode == "short":
        return calls.filter(F.col("duration_s") < SHORT_SECONDS)
    raise ValueError(f"unknown duration mode {mode!r}")


def call_kpis(calls: DataFrame) -> DataFrame:
    """One row: volume, mean duration, meaningful share, short mean, managers."""
    d = F.col("duration_s")
    agg = calls.agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.avg(d).alias("avg_duration"),
        F.count_if(_meaningful()).alias("meaningful"),
        F.avg(F.when(d < SHORT_SECONDS, d)).alias("short_avg"),
        F.count_distinct("manager").alias("managers"),
    )
    empty = F.col("total_calls") == 0
    return agg.select(
        "total_calls",
        F.when(empty, F.lit(0.0)).otherwise(F.col("avg_duration")).alias("avg_duration"),
        "meaningful",
        F.when(empty, F.lit(0.0))
        .otherwise(F.col("meaningful") / F.col("total_calls") * 100.0).alias("meaningful_pct"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("short_avg")).alias("short_avg"),
        "managers",
    )


def calls_by_hour(calls: DataFrame) -> DataFrame:
    """Calls per hour of day; hours without calls are absent."""
    return (calls.filter(F.col("call_hour").isNotNull()).groupBy("call_hour")
            .agg(F.count(F.lit(1)).alias("calls")))


def calls_by_month(calls: DataFrame) -> DataFrame:
    """Calls per month; calls without a readable start form the NULL month."""
    return calls.groupBy("call_month").agg(F.count(F.lit(1)).alias("calls"))


def weekday_spine(spark: SparkSession) -> DataFrame:
    """The seven days, Monday = 1 .. Sunday = 7."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_index"),
        F.element_at(names, F.col("id").cast("int")).alias("call_weekday"))


def calls_by_weekday(calls: DataFrame) -> DataFrame:
    """Calls per weekday, always seven rows; a day without calls has NULL calls."""
    counts = (calls.filter(F.col("call_start").isNotNull())
              .groupBy((F.weekday("call_start") + 1).alias("day_index"))
              .agg(F.count(F.lit(1)).alias("calls")))
    spine = weekday_spine(calls.sparkSession)
    return (spine.join(F.broadcast(counts), "day_index", "left")
            .select("day_index", "call_weekday", "calls"))


def call_type_mix(calls: DataFrame) -> DataFrame:
    """Calls per type with its share of all typed calls."""
    counts = (calls.filter(F.col("call_type").isNotNull()).groupBy("call_type")
              .agg(F.count(F.lit(1)).alias("calls")))
    # The window runs over the handful of call types, not over calls.
    total = F.sum("calls").over(Window.partitionBy())
    return counts.select("call_type", "calls", (F.col("calls") / total * 100.0).alias("pct"))


def manager_call_stats(calls: DataFrame) -> DataFrame:
    """Per call owner: calls, mean duration and rounded meaningful share."""
    return (calls.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.avg("duration_s").alias("avg_duration"),
        round_half_even(F.count_if(_meaningful()) / F.count(F.lit(1)) * 100.0, 1)
        .alias("meaningful_share")))


def manager_call_performance(calls: DataFrame, ascending: bool = False) -> DataFrame:
    """Call owners ranked by meaningful share, ties by name."""
    return rank_by(manager_call_stats(calls), "meaningful_share", "manager", ascending)


def call_hour_weekday_matrix(calls: DataFrame) -> DataFrame:
    """Calls and meaningful share per (weekday, hour)."""
    return (calls.filter(F.col("call_start").isNotNull())
            .groupBy("call_weekday", "call_hour").agg(
                F.count(F.lit(1)).alias("calls"),
                (F.count_if(_meaningful()) / F.count(F.lit(1)) * 100.0).alias("meaningful_pct")))
