"""Approximate counts and quantiles with bounded memory per group.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it keeps
exact coupon lists while a group is small and switches to a fixed-size HLL
array as it grows, so small groups come out exact and large ones stay within
a small relative error. Quantiles use ``percentile_approx``. Both sketches
merge map-side, so a group holding a large share of the rows never needs its
values gathered in one place, and stored sketches can be unioned later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2 ** 14) = 0.8 %, so 5 % is more than six standard errors.
LG_CONFIG_K = 14
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: Column | str, lg_k: int = LG_CONFIG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``column``.

    The sketch skips empty text, so text that can be empty comes with a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_contacts_by_month(rows: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    return (rows.filter(F.col("created_month").isNotNull()).groupBy("created_month")
            .agg(approx_distinct(F.concat(F.lit("="), "contact"), lg_k).alias("contacts")))


def approx_campaign_reach(rows: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    return (rows.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(F.concat(F.lit("="), "contact"), lg_k).alias("contacts"),
        approx_distinct("deal_id", lg_k).alias("deals")))


def approx_call_duration_quantiles(calls: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (calls.filter(F.col("manager").isNotNull() & F.col("duration_s").isNotNull())
            .groupBy("manager").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("manager", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
