"""Daily call volume forecast per manager.

A seasonal mean over the whole call log: each manager's forecast for a future
day is the weighted mean number of calls on that weekday, where a week counts
half as much as one ``half_life_weeks`` later and days without calls count as
zero. Calls are grouped per (manager, weekday) before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def call_volume_forecast(calls: DataFrame, horizon_days: int = 28, half_life_weeks: float = 8.0,
                         today: Column | None = None) -> DataFrame:
    """``manager, forecast_date, weekday, forecast_calls`` for the days after the log's last one.

    Every manager with a call gets a forecast. Repeated exports of a call count
    once. Calls dated after ``today`` (default: the current date) are mistakes and
    left out; a quiet day at the end of the log counts like any other.
    """
    today = F.current_date() if today is None else today
    dated = (calls.filter(F.col("call_start").isNotNull() & F.col("manager").isNotNull())
             .where(F.to_date("call_start") <= today)
             .dropDuplicates(["call_id"])
             .groupBy("manager", F.to_date("call_start").alias("day"))
             .agg(F.count(F.lit(1)).alias("calls")))
    first, last = (dated.select(end("day")).scalar() for end in (F.min, F.max))
    decay = 0.5 ** (1 / half_life_weeks)
    weeks = F.floor(F.datediff(last, first) / 7) + 1
    total = (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    age = F.floor(F.datediff(last, "day") / 7)
    per_weekday = (dated.groupBy("manager", (F.weekday("day") + 1).alias("day_index"))
                   .agg(F.sum(F.col("calls") * F.pow(F.lit(decay), age)).alias("weighted"))
                   .select("manager", "day_index", (F.col("weighted") / total).alias("mean_calls")))
    days = F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))
    grid = (dated.select("manager").distinct()
            .select("manager", F.explode(days).alias("forecast_date"))
            .withColumn("day_index", F.weekday("forecast_date") + 1))
    out = grid.join(per_weekday, ["manager", "day_index"], "left")
    return out.select("manager", "forecast_date",
                      F.date_format("forecast_date", "EEEE").alias("weekday"),
                      F.coalesce("mean_calls", F.lit(0.0)).alias("forecast_calls"))
