"""Marketing operators: spend layers, unit economics and spend allocation.

The export repeats an ad-spend line on every deal row it was joined to. The
spend layer therefore averages spend per (spend_month, source, campaign) key
instead of summing it; every later number is built from that layer and from
deal-level aggregates; totals enter as scalar subqueries (one small job whose
value is inlined), never collected through Python or joined as a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import first_non_null, number_or_null_text, safe_div, tier
from salescope.operators.deals import PAYMENT_DONE, is_payment_done, is_real_paid_deal
from salescope.operators.deals import not_trial_or_demo
from salescope.operators.ranking import rank_by, top_k

K = ["spend_month", "source", "campaign"]
PAID_ATTRIBUTES = ["contact", "product", "education_type", "source", "campaign", "spend_month"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- layers over export rows ------------------------------------------------

def campaign_month_spend(rows: DataFrame) -> DataFrame:
    """Per campaign month: summed impressions and clicks, mean spend.

    Junk and missing spend enter the mean as 0.
    """
    return (rows.filter(_all_present(K)).groupBy(*K).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.avg("spend").alias("spend")))


def unusual_campaign_months(spend: DataFrame, months: int = 6, least_months: int = 3,
                            deviations: float = 3.0, least_change: float = 0.1) -> DataFrame:
    """Campaign months whose spend left the usual range of the ``months`` calendar months before.

    The usual spend is the median of those months, and the range follows from
    the median distance to it, so one earlier outlier does not widen it. A
    month also has to differ by ``least_change`` of the usual spend. Campaigns
    with fewer than ``least_months`` earlier months in that time are never unusual.
    """

    def median(values: Column) -> Column:
        ordered, size = F.sort_array(values), F.size(values)
        return (F.get(ordered, ((size - 1) / 2).cast("int")) + F.get(ordered, (size / 2).cast("int"))) / 2

    year, month = F.substring("spend_month", 1, 4).cast("int"), F.substring("spend_month", 6, 2).cast("int")
    real = spend.where(F.col("spend_month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$")).withColumn("_month", year * 12 + month)
    past = Window.partitionBy("source", "campaign").orderBy("_month").rangeBetween(-months, -1)
    known = real.withColumn("past", F.collect_list("spend").over(past)).withColumn("months", F.size("past"))
    usual = F.when(F.col("months") >= least_months, median(F.col("past")))
    ranges = known.withColumn("usual", usual).withColumn(
        "spread", F.when(F.col("usual").isNotNull(), median(F.transform("past", lambda value: F.abs(value - F.col("usual"))))))
    change = F.abs(F.col("spend") - F.col("usual"))
    # 1.4826 turns a median distance into a standard deviation for normal values.
    unusual = (change > deviations * 1.4826 * F.col("spread")) & (change > least_change * F.col("usual"))
    return ranges.select("spend_month", "source", "campaign", "spend", "months", "usual", "spread",
                         F.coalesce(unusual, F.lit(False)).alias("unusual"))


def paid_deals(rows: DataFrame, amount_agg: str = "sum") -> DataFrame:
    """Per deal with Payment Done rows of a positive amount: first attributes of
    those rows and their amount.

    ``amount_agg="sum"`` (the report's definition) adds the amount of every
    such row, so a payment repeated on fanned-out rows counts each time;
    ``"max"`` takes the largest amount instead, undoing that repetition.
    """
    if amount_agg not in ("sum", "max"):
        raise ValueError(f"amount_agg must be 'sum' or 'max', not {amount_agg!r}")
    paid_rows = rows.filter(F.coalesce((F.col("stage") == PAYMENT_DONE)
                                       & (F.col("amount_paid") > 0), F.lit(False)))
    amount = F.sum("amount_paid") if amount_agg == "sum" else F.max("amount_paid")
    return paid_rows.groupBy("deal_id").agg(
        *[first_non_null(c).alias(c) for c in PAID_ATTRIBUTES], amount.alias("paid"))


def campaign_month_sales(paid: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and deals per campaign month of paid deals."""
    # paid_deals holds one row per deal, so counting rows counts distinct deals.
    return (paid.filter(_all_present(K)).groupBy(*K).agg(
        F.sum("paid").alias("revenue"),
        F.count_distinct("contact").alias("buyers"),
        F.count(F.lit(1)).alias("deals")))


def product_paid_totals(paid: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and deals per product of paid deals."""
    return (paid.filter(F.col("product").isNotNull()).groupBy("product").agg(
        F.sum("paid").alias("revenue"),
        F.count_distinct("contact").alias("buyers"),
        F.count(F.lit(1)).alias("deals")))


def effective_spend(spend: DataFrame, paid: DataFrame) -> DataFrame:
    """One row: spend of campaign months with a paid deal, and all spend.

    The paid deals' keys are de-duplicated, so a campaign month counts once
    however many deals it has; both sums come from one pass over the layer.
    """
    keys = (paid.filter(_all_present(K)).select(*K).distinct()
            .withColumn("_paid", F.lit(True)))
    flagged = spend.join(keys, K, "left")
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col("_paid"), F.col("spend"))), F.lit(0.0))
        .alias("effective_spend"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_spend"))


def campaign_month_return(spend: DataFrame, sales: DataFrame) -> DataFrame:
    """Spend against paid revenue for every campaign month, with ROAS."""
    joined = spend.select(*K, "spend").join(sales, K, "full_outer")
    return joined.select(
        *K,
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("deals", F.lit(0)).alias("deals"),
    ).withColumn("roas", F.try_divide(F.col("revenue"), F.col("spend")))


def campaign_first_spend(rows: DataFrame) -> DataFrame:
    """First recorded spend text of each source and campaign, read as a number.

    The raw text is used (not the coerced spend), so a pair whose rows all
    lack spend stays NULL while unreadable text counts as 0.
    """
    first = (rows.filter(_all_present(["source", "campaign"]))
             .groupBy("source", "campaign")
             .agg(first_non_null("spend_text").alias("spend_text")))
    spend = F.when(F.col("spend_text").isNotNull(),
                   F.coalesce(number_or_null_text("spend_text"), F.lit(0.0)))
    return first.select("source", "campaign", spend.alias("spend"))


# --- unit economics over collapsed deals --------------------------------------

UNIT_COLUMNS = ["ua", "buyers", "transactions", "revenue", "ac", "aov", "cogs_rate",
                "total_cogs", "cogs_per_tx", "cpa", "apc", "c1", "cltv", "ltc", "cm", "roi",
                "gm_pct"]


def unit_economics(deals: DataFrame, acquisition_cost: DataFrame, ac_column: str,
                   dynamic_cogs: bool = True, fixed_rate: float = 0.30,
                   fixed_fee: float = 50.0) -> DataFrame:
    """One row of unit economics charged with ``acquisition_cost[ac_column]``.

    Dynamic cost of goods: 5 % above an order value of 1000, else 8 %, plus a
    fee of 2 % of the order value per transaction. Fixed: ``fixed_rate`` plus
    ``fixed_fee`` per transaction.
    """
    base = deals.agg(
        F.count(F.lit(1)).alias("ua"),
        F.count_if(is_real_paid_deal()).alias("buyers"),
        F.coalesce(F.sum(F.when(not_trial_or_demo() & is_payment_done(),
                                F.col("amount_paid"))), F.lit(0.0)).alias("revenue"))
    ac = acquisition_cost.select(F.col(ac_column).cast("double")).scalar()
    u = base.withColumn("ac", ac).withColumn("transactions", F.col("buyers"))
    u = u.withColumn("aov", safe_div("revenue", "transactions"))
    if dynamic_cogs:
        u = u.withColumn("cogs_rate", tier("aov", [1000.0], [0.05], 0.08))
        fee = F.lit(0.02) * F.col("aov")
    else:
        u = u.withColumn("cogs_rate", F.lit(fixed_rate))
        fee = F.lit(fixed_fee)
    u = u.withColumn("total_cogs", F.col("revenue") * F.col("cogs_rate")
                     + fee * F.col("transactions"))
    u = u.select(
        "*",
        safe_div("total_cogs", "transactions").alias("cogs_per_tx"),
        safe_div("ac", "buyers").alias("cpa"),
        safe_div("transactions", "buyers").alias("apc"),
        safe_div("buyers", "ua", 100.0).alias("c1"),
        safe_div("ac", "ua").alias("ltc"),
        (F.col("revenue") - F.col("total_cogs") - F.col("ac")).alias("cm"),
        safe_div(F.col("revenue") - F.col("ac"), "ac", 100.0).alias("roi"),
        safe_div(F.col("revenue") - F.col("total_cogs"), "revenue", 100.0).alias("gm_pct"),
    )
    u = u.withColumn("cltv", (F.col("aov") - F.col("cogs_per_tx")) * F.col("apc"))
    return u.select(*UNIT_COLUMNS)


BREAKDOWN_ITEMS = ["Revenue", "COGS", "Acquisition", "CM"]


def per_customer_breakdown(units: DataFrame) -> DataFrame:
    """Per-buyer waterfall: revenue, minus cost of goods, minus acquisition, margin."""
    none = F.col("buyers") == 0

    def val(c: Column) -> Column:
        return F.when(none, F.lit(0.0)).otherwise(c)

    values = [F.col("aov"), -F.col("cogs_per_tx"), -F.col("cpa"),
              F.col("aov") - F.col("cogs_per_tx") - F.col("cpa")]
    items = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("item"), val(v).alias("value"))
             for i, (name, v) in enumerate(zip(BREAKDOWN_ITEMS, values), start=1)]
    return units.select(F.explode(F.array(*items)).alias("s")).select("s.*")


# --- product economics ------------------------------------------------------------

def product_sales(deals: DataFrame) -> DataFrame:
    """Per product of real paid deals: customers, transactions, revenue, mean."""
    return (deals.filter(is_real_paid_deal() & F.col("product").isNotNull())
            .groupBy("product").agg(
                F.count_distinct("contact").alias("customers"),
                F.count(F.lit(1)).alias("transactions"),
                F.sum("amount_paid").alias("revenue"),
                F.avg("amount_paid").alias("avg_transaction")))


def product_campaign_revenue(deals: DataFrame) -> DataFrame:
    """Revenue of real paid deals per product, source and campaign."""
    keys = ["product", "source", "campaign"]
    return (deals.filter(is_real_paid_deal() & _all_present(keys)).groupBy(*keys)
            .agg(F.sum("amount_paid").alias("revenue")))


def product_campaign_spend(pairs: DataFrame, first_spend: DataFrame) -> DataFrame:
    """Per product, the whole first spend of every campaign that sold it."""
    joined = pairs.select("product", "source", "campaign").join(
        first_spend, ["source", "campaign"], "left")
    return joined.groupBy("product").agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("product_spend"))


def allocate_spend(sales: DataFrame, product_spend: DataFrame, total: DataFrame,
                   total_column: str = "effective_spend") -> DataFrame:
    """Spread ``total`` over products by their campaign spend weights.

    When no product carries a weight the split follows revenue. The sums run
    as a window over the product rows (one row per product, a small
    dimension), so they come from the same pass; the total is a scalar
    subquery.
    """
    products = (sales.select("product", "revenue")
                .join(product_spend, "product", "left")
                .withColumn("product_spend", F.coalesce("product_spend", F.lit(0.0))))
    every_product = Window.partitionBy()
    w = F.sum("product_spend").over(every_product)
    r = F.sum("revenue").over(every_product)
    t = total.select(F.col(total_column).cast("double")).scalar()
    by_weight = F.col("product_spend") * (t / w)
    by_revenue = F.col("revenue") / r * t
    spend = F.when(w != 0, by_weight).otherwise(by_revenue)
    return products.select("product", "revenue", "product_spend",
                           spend.alias("marketing_spend"))


PRODUCT_ECONOMICS_COLUMNS = [
    "position", "product", "customers", "transactions", "revenue", "avg_transaction",
    "marketing_spend", "cpa", "aov", "apc", "ltv", "ltv_cac", "cogs_rate", "total_cogs",
    "gross_margin", "contribution", "roi", "efficiency"]


def product_economics(sales: DataFrame, allocation: DataFrame,
                      ltv_multiplier: float = 1.2) -> DataFrame:
    """Per-product CPA, AOV, LTV, LTV/CAC, tiered cost of goods, margins, ROI."""
    p = sales.join(allocation.select("product", "marketing_spend"), "product", "left")
    p = p.select(
        "*",
        safe_div("marketing_spend", "customers").alias("cpa"),
        safe_div("revenue", "transactions").alias("aov"),
        safe_div("transactions", "customers").alias("apc"),
        tier("avg_transaction", [2000.0, 1000.0], [0.15, 0.25], 0.35).alias("cogs_rate"))
    p = p.withColumn("ltv", F.col("aov") * F.col("apc") * F.lit(ltv_multiplier))
    p = p.withColumn("ltv_cac", safe_div("ltv", "cpa"))
    p = p.withColumn("total_cogs", F.col("revenue") * F.col("cogs_rate"))
    p = p.withColumn("gross_margin", F.col("revenue") - F.col("total_cogs"))
    p = p.withColumn("contribution", F.col("gross_margin") - F.col("marketing_spend"))
    p = p.withColumn("roi", safe_div("contribution", "marketing_spend", 100.0))
    p = p.withColumn("efficiency", tier("ltv_cac", [2.0, 1.0], ["High", "Medium"], "Low"))
    ranked = rank_by(p, "roi", "product")
    return ranked.select(*PRODUCT_ECONOMICS_COLUMNS)


def top_products_by_spend(allocation: DataFrame, k: int = 8) -> DataFrame:
    return top_k(allocation.select("product", "marketing_spend"), "marketing_spend",
                 "product", k)


def budget_revenue_share(economics: DataFrame, spend: DataFrame, units: DataFrame) -> DataFrame:
    """Each product's share of effective spend and of total revenue."""
    budget = spend.select("effective_spend").scalar()
    revenue = units.select("revenue").scalar()
    return economics.select(
        "product",
        (F.try_divide(F.col("marketing_spend"), budget) * 100.0).alias("budget_pct"),
        (F.try_divide(F.col("revenue"), revenue) * 100.0).alias("revenue_pct"))


def minmax_scale(df: DataFrame, column: str, lo: float = 30.0, hi: float = 90.0,
                 flat: float = 80.0, name: str = "size") -> DataFrame:
    """Scale ``column`` linearly onto ``[lo, hi]``; ``flat`` when all values are equal.

    Meant for per-dimension rows (one per product): the bounds are a window
    over the whole frame.
    """
    every_row = Window.partitionBy()
    low = F.min(column).over(every_row)
    high = F.max(column).over(every_row)
    scaled = (F.when(high == low, F.lit(flat))
              .otherwise(F.lit(lo) + (F.col(column) - low) / (high - low) * (hi - lo)))
    return df.withColumn(name, scaled)


def source_month_return(spend: DataFrame, sales: DataFrame) -> DataFrame:
    """Spend, paid revenue and ROAS per spend month and source (all campaigns)."""
    by_campaign = campaign_month_return(spend, sales)
    agg = by_campaign.groupBy("spend_month", "source").agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"),
        F.sum("deals").alias("deals"),
        F.count(F.lit(1)).alias("campaigns"))
    return agg.withColumn("roas", F.try_divide(F.col("revenue"), F.col("spend")))


def cohort_payback(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """How the leads created in a month earn back that month's ad spend.

    One row per creation month and age in months, without gaps up to the latest
    sale of any cohort, with the sales made and revenue earned by that age. A
    sale belongs to its closing month, or to the creation month if it has no
    closing date or an earlier one. ``spend`` is the campaign month spend.
    """
    number = lambda time: F.year(time) * 12 + F.month(time)
    created = number(F.to_date("created_month", "yyyy-MM"))
    sale = is_real_paid_deal()
    by_age = (deals.where("created_month IS NOT NULL").withColumn("_created", created)
              .withColumn("age_months", F.when(sale, F.greatest(
                  F.lit(0), F.coalesce(number("closing_date") - F.col("_created"), F.lit(0)))))
              .groupBy("created_month", "_created", "age_months").agg(
                  F.count(F.lit(1)).alias("leads"),
                  F.sum(F.when(sale, F.col("amount_paid"))).alias("revenue")))
    last = by_age.select(F.max(F.col("_created") + F.col("age_months"))).scalar()
    cohorts = by_age.groupBy("created_month", "_created").agg(F.sum("leads").alias("leads"))
    costs = spend.groupBy(F.col("spend_month").alias("created_month")).agg(F.sum("spend").alias("spend"))
    ages = F.sequence(F.lit(0), F.greatest(F.lit(0), F.coalesce(last - F.col("_created"), F.lit(0))))
    grid = cohorts.join(costs, "created_month", "left").select(
        "created_month", F.explode(ages).alias("age_months"), "leads",
        F.coalesce("spend", F.lit(0.0)).alias("spend"))
    sales = by_age.where("age_months IS NOT NULL").select(
        "created_month", "age_months", F.col("leads").alias("_sales"), F.col("revenue").alias("_revenue"))
    so_far = Window.partitionBy("created_month").orderBy("age_months")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    return (grid.join(sales, ["created_month", "age_months"], "left")
            .select("created_month", "age_months", "leads", "spend", total("_sales").cast("long").alias("sales"),
                    total("_revenue").cast("double").alias("revenue"))
            .withColumn("paid_back", F.col("revenue") >= F.col("spend")))
