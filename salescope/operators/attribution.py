"""What a contact's deals say together: which campaigns led to a sale, and which course follows which.

A contact may own very many deals, so nothing here pairs a contact's deals with
each other: running totals along their creation times take the place of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import ntz_micros
from salescope.operators.deals import is_real_paid_deal, real_paid_deals
from salescope.operators.history import day_of
from salescope.operators.sequence import busy_keys, exclusive_prefix, split_busy


def campaign_sales_credit(deals: DataFrame) -> DataFrame:
    """Sales and revenue credited to the campaigns that brought the buyer in before.

    A sale's touches are its contact's deals with a campaign, created up to the
    sale's creation time. Its amount goes to the first touch, to the last one,
    and in equal shares to all.
    """
    sale = is_real_paid_deal()
    own = deals.where("contact IS NOT NULL AND created_time IS NOT NULL").select(
        "contact", "campaign", ntz_micros("created_time").alias("_t"), F.col("deal_id").alias("first_id"),
        F.col("deal_id").alias("last_id"), F.col("campaign").isNotNull().cast("long").alias("touches"),
        sale.cast("long").alias("sales"), F.when(sale, F.col("amount_paid")).alias("amount")).where("touches > 0 OR sales > 0")
    few, many = split_busy(own, "contact", busy_keys(deals.where("contact IS NOT NULL"), "contact"))
    # Deals of a busy contact that were created at once, as by an import, are merged before they are put in order.
    many = many.groupBy("contact", "campaign", "_t").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"),
        *[F.sum(name).alias(name) for name in ("touches", "sales", "amount")])
    # Summed up in a stage of its own, so that no task holds both the sorted deals and the sums in memory.
    credits = _credits(few, whole=True).repartition("contact", "campaign").union(_credits(many, whole=False))
    amounts = [F.sum(name).alias(name) for name in ("first_touch", "last_touch", "shared")]
    return (credits.groupBy("contact", "campaign").agg(F.max("sales").alias("sales"), *amounts)
            .where("sales > 0").groupBy("campaign").agg(F.sum("sales").alias("sales"), *amounts))


def _credits(deals: DataFrame, whole: bool) -> DataFrame:
    """What sales credit to each touch; ``whole`` orders every contact's deals in one piece.

    Touches and sales are put in order of time, touches first. Going forward, a
    sale counts the touches before it; going back, a touch adds up the shares of
    the sales after it.
    """
    touch = ~F.col("is_sale")
    events = (deals.withColumn("is_sale", F.explode(F.array(F.lit(False), F.lit(True))))
              .where(F.when(touch, F.col("touches")).otherwise(F.col("sales")) > 0).select(
                  "contact", "_t", "is_sale", F.when(touch, F.col("touches")).alias("touches"),
                  F.when(touch, F.struct("_t", "first_id", "campaign")).alias("_first"),
                  F.when(touch, F.struct("_t", "last_id", "campaign")).alias("_last"),
                  F.when(~touch, F.col("sales")).alias("sales"), F.when(~touch, F.col("amount")).alias("amount")))
    reached = exclusive_prefix(events, "contact", ["_t", "is_sale"], None if whole else day_of("_t"), {
        "before": ("sum", "touches"), "first": ("min", "_first"), "last": ("max", "_last")})
    reached = reached.where(touch | (F.col("before") > 0)).select(
        "contact", (-F.col("_t")).alias("_back"), touch.alias("is_touch"), "touches", "sales", "amount",
        (F.col("amount") / F.col("before")).alias("share"), F.when(touch, F.col("_first.campaign")).alias("campaign"),
        F.when(~touch, F.col("first.campaign")).alias("first"), F.when(~touch, F.col("last.campaign")).alias("last"))
    credited = exclusive_prefix(reached, "contact", ["_back", "is_touch"], None if whole else day_of("_back"), {
        "later_sales": ("sum", "sales"), "later_share": ("sum", "share")})
    none, amount = F.lit(0.0), F.col("amount")

    def credit(campaign: str, sales: Column, first_touch: Column, last_touch: Column, shared: Column) -> Column:
        return F.struct(F.col(campaign).alias("campaign"), sales.cast("long").alias("sales"), first_touch.alias("first_touch"),
                        last_touch.alias("last_touch"), shared.alias("shared"))

    return credited.select("contact", F.explode(
        F.when(F.col("is_touch"), F.array(
            credit("campaign", F.col("later_sales"), none, none, F.col("later_share") * F.col("touches"))))
        .otherwise(F.array(credit("first", F.lit(0), amount, none, none), credit("last", F.lit(0), none, amount, none)))
        ).alias("credit")).select("contact", "credit.*")


def next_course(deals: DataFrame) -> DataFrame:
    """Which course buyers take after each course, how often, and after how many days."""
    bought = real_paid_deals(deals).where("contact IS NOT NULL AND product IS NOT NULL AND created_time IS NOT NULL").select(
        "contact", "product", (-ntz_micros("created_time")).alias("_back"), (-F.col("deal_id")).alias("_id"))
    bought = bought.withColumn("_own", F.struct("product", "_back"))
    followed = exclusive_prefix(bought, "contact", ["_back", "_id"], day_of("_back"), {"_next": ("last", "_own")})
    days = (F.col("_back") - F.col("_next._back")) / 86_400e6
    pairs = followed.groupBy("product", F.col("_next.product").alias("next_product")).agg(
        F.count("*").alias("purchases"), F.avg(days).alias("avg_days"))
    totals = pairs.groupBy("product").agg(F.sum("purchases").alias("all_purchases"))
    return pairs.join(totals, "product").select(
        "product", "next_product", "purchases", (F.col("purchases") / F.col("all_purchases") * 100.0).alias("share_pct"), "avg_days")
