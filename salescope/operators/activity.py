"""Operators joining deal results with call activity.

Both sides are aggregated to their join key first (per deal, per manager or
per manager and month), so the joins run on one row per key and a busy
manager or deal cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.calls import MEANINGFUL_SECONDS
from salescope.operators.deals import is_real_sale
from salescope.operators.sequence import exclusive_prefix


def _meaningful():
    return F.coalesce(F.col("duration_s") >= MEANINGFUL_SECONDS, F.lit(False))


def deal_call_activity(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Per deal: distinct calls, meaningful calls, talk time and first call."""
    linked = (calls.filter(F.col("deal_id").isNotNull())
              .select("deal_id", "call_id", "duration_s", "call_start").distinct())
    per_deal = linked.groupBy("deal_id").agg(
        F.count_distinct("call_id").alias("calls"),
        F.count_distinct(F.when(_meaningful(), F.col("call_id"))).alias("meaningful_calls"),
        F.sum("duration_s").alias("talk_seconds"),
        F.min("call_start").alias("first_call"))
    joined = deals.select("deal_id", "stage", "is_won").join(per_deal, "deal_id", "left")
    return joined.select(
        "deal_id", "stage", "is_won",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("meaningful_calls", F.lit(0)).alias("meaningful_calls"),
        F.coalesce("talk_seconds", F.lit(0.0)).alias("talk_seconds"),
        "first_call")


def manager_scorecard(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per manager with deal results beside call activity."""
    deal_side = (deals.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(is_real_sale()).alias("real_wins")))
    call_side = (calls.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("call_id").alias("distinct_calls"),
        F.count_if(_meaningful()).alias("meaningful")))
    j = deal_side.join(call_side, "manager", "full_outer")
    # Rates are NULL on the side where the manager has no rows.
    return j.select(
        "manager",
        F.coalesce("deals", F.lit(0)).alias("deals"),
        F.coalesce("real_wins", F.lit(0)).alias("real_wins"),
        (F.try_divide(F.col("real_wins").cast("double"), F.col("deals")) * 100.0)
        .alias("win_rate"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("distinct_calls", F.lit(0)).alias("distinct_calls"),
        (F.try_divide(F.col("meaningful").cast("double"), F.col("calls")) * 100.0)
        .alias("meaningful_pct"),
        F.try_divide(F.coalesce("distinct_calls", F.lit(0)).cast("double"), F.col("deals"))
        .alias("calls_per_deal"))


def manager_monthly_activity(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Per manager and month: deals created and won, calls and meaningful calls."""
    deal_side = (deals.filter(F.col("manager").isNotNull() & F.col("created_month").isNotNull())
                 .groupBy("manager", F.col("created_month").alias("month")).agg(
                     F.count(F.lit(1)).alias("deals_created"),
                     F.count_if(F.col("is_won")).alias("deals_won")))
    call_side = (calls.filter(F.col("manager").isNotNull() & F.col("call_month").isNotNull())
                 .groupBy("manager", F.col("call_month").alias("month")).agg(
                     F.count(F.lit(1)).alias("calls"),
                     F.count_if(_meaningful()).alias("meaningful_calls")))
    j = deal_side.join(call_side, ["manager", "month"], "full_outer")
    return j.select("manager", "month",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in
                      ["deals_created", "deals_won", "calls", "meaningful_calls"]])


def call_attempts_to_reach(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Outbound calls to each lead, numbered up to the first that reaches it.

    One row per attempt number: the leads tried and reached by that attempt,
    and how many of those reached bought. Repeated exports of a call count once.
    """
    attempts = (calls.where("call_type = 'Outbound' AND call_start IS NOT NULL AND deal_id IS NOT NULL")
                .dropDuplicates(["call_id"])
                .select("deal_id", "call_start", "call_id", F.lit(1).alias("_one"),
                        _meaningful().cast("int").alias("_reached")))
    numbered = exclusive_prefix(attempts, "deal_id", ["call_start", "call_id"], F.to_date("call_start"),
                                {"_before": ("sum", "_one"), "_done": ("max", "_reached")})
    tried = (numbered.where("_done IS NULL OR _done = 0")
             .join(deals.select("deal_id", "is_won"), "deal_id")
             .groupBy((F.col("_before") + 1).cast("int").alias("attempt")).agg(
                 F.count(F.lit(1)).alias("tried"),
                 F.sum("_reached").alias("reached"),
                 F.count_if((F.col("_reached") == 1) & F.col("is_won")).alias("won")))
    return tried.select("attempt", "tried", "reached", (F.col("reached") / F.col("tried") * 100).alias("reach_pct"),
                        "won", F.try_divide("won", "reached").alias("_rate")).withColumn(
        "win_pct", F.col("_rate") * 100).drop("_rate")
