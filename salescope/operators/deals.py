"""Deal operators: collapse the fanned-out export, classify and summarise deals.

The export repeats a deal on several rows (one per joined ad-spend line), so
every deal-level number starts from ``collapse_deals``: one hash-partitioned
aggregation on ``deal_id`` with a map-side partial phase, which also keeps a
deal with very many rows from landing whole in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import first_non_null, last_non_null, month_text, round_half_even
from salescope.functions import safe_div, safe_pct
from salescope.operators.ranking import rank_by, top_k

PAYMENT_DONE = "Payment Done"
LOST = "Lost"
# Payments of at most this many euros are demo or formal payments, not sales.
DEMO_AMOUNT_MAX = 9

FIRST_VALUE_COLUMNS = ["manager", "contact", "source", "campaign", "product",
                       "education_type", "closing_type"]

DEAL_COLUMNS = [
    "deal_id", "stage", "manager", "contact", "source", "campaign", "product",
    "education_type", "closing_type", "amount_paid", "offer_total", "is_trial",
    "is_demo_payment", "has_payment", "sla_hours", "closing_date", "created_time",
    "created_month", "is_real_payment", "is_demo", "is_won", "is_lost", "is_active",
]


# --- named predicates on collapsed deals --------------------------------------

def is_payment_done() -> Column:
    return F.coalesce(F.col("stage") == PAYMENT_DONE, F.lit(False))


def is_real_sale() -> Column:
    """Payment Done with more than a demo amount; trial and demo flags not tested."""
    return is_payment_done() & (F.col("amount_paid") > DEMO_AMOUNT_MAX)


def not_trial_or_demo() -> Column:
    """Both flags known to be false (a NULL flag does not pass)."""
    return F.coalesce((F.col("is_trial") == F.lit(False))
                      & (F.col("is_demo_payment") == F.lit(False)), F.lit(False))


def is_real_paid_deal() -> Column:
    """A buyer's deal: real sale that is neither trial nor demo."""
    return not_trial_or_demo() & is_real_sale()


def classify(deals: DataFrame) -> DataFrame:
    """Add the deal classes used by the deal report (amount already NULL-free)."""
    amount = F.col("amount_paid")
    stage = F.col("stage")
    return deals.select(
        *deals.columns,
        F.coalesce(amount > DEMO_AMOUNT_MAX, F.lit(False)).alias("is_real_payment"),
        F.coalesce(amount.between(0, DEMO_AMOUNT_MAX), F.lit(False)).alias("is_demo"),
        (is_real_sale() & ~F.coalesce(F.col("is_trial"), F.lit(False))).alias("is_won"),
        F.coalesce(stage == LOST, F.lit(False)).alias("is_lost"),
        (stage.isNull() | ~stage.isin(LOST, PAYMENT_DONE)).alias("is_active"),
    )


def collapse_deals(rows: DataFrame) -> DataFrame:
    """One row per deal from curated export rows.

    Stage is the last non-NULL stage in export order; descriptive fields are
    the first non-NULL values; amounts, flags, response time and closing date
    take the largest value; creation time the earliest. Amounts default to 0.
    """
    aggs = [last_non_null("stage").alias("stage")]
    aggs += [first_non_null(c).alias(c) for c in FIRST_VALUE_COLUMNS]
    aggs += [
        F.max("amount_paid").alias("amount_paid"),
        F.max("offer_total").alias("offer_total"),
        F.max("is_trial").alias("is_trial"),
        F.max("is_demo_payment").alias("is_demo_payment"),
        F.max("has_payment").alias("has_payment"),
        F.max("sla_hours").alias("sla_hours"),
        F.max("closing_date").alias("closing_date"),
        F.min("created_time").alias("created_time"),
    ]
    deals = rows.groupBy("deal_id").agg(*aggs)
    deals = deals.select(
        "deal_id", "stage", "manager", "contact", "source", "campaign", "product",
        "education_type", "closing_type",
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
        F.coalesce("offer_total", F.lit(0.0)).alias("offer_total"),
        "is_trial", "is_demo_payment", "has_payment", "sla_hours", "closing_date",
        "created_time", month_text("created_time").alias("created_month"))
    return classify(deals)


def kpi_totals() -> list[Column]:
    """Counts per class and real payments, as aggregates over collapsed deals."""
    stage = F.col("stage")
    real = is_real_sale()
    formal = is_payment_done() & (F.col("amount_paid") <= DEMO_AMOUNT_MAX)
    payment = F.when(real, F.col("amount_paid"))
    return [
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(stage.isNull() | ~stage.isin(LOST, PAYMENT_DONE)).alias("active"),
        F.count_if(F.coalesce(stage == LOST, F.lit(False))).alias("lost"),
        F.count_if(real).alias("real_paid"),
        F.count_if(formal).alias("formal_paid"),
        F.coalesce(F.avg(payment), F.lit(0.0)).alias("avg_payment"),
        F.coalesce(F.sum(payment), F.lit(0.0)).alias("total_revenue"),
    ]


def deal_kpis(deals: DataFrame) -> DataFrame:
    """Headline counts and shares over collapsed deals (one row, zeros when empty)."""
    agg = deals.agg(*kpi_totals())
    total = F.col("total_leads")
    return agg.select(
        "total_leads",
        "active", safe_div("active", total, 100.0).alias("active_pct"),
        "lost", safe_div("lost", total, 100.0).alias("lost_pct"),
        "real_paid", safe_div("real_paid", total, 100.0).alias("real_paid_pct"),
        "formal_paid", safe_div("formal_paid", total, 100.0).alias("formal_paid_pct"),
        "avg_payment", "total_revenue",
    )


SELECTION_COLUMNS = ["manager", "stage", "source", "campaign"]


def deal_selections(rows: DataFrame) -> DataFrame:
    """Each deal as the selections of ``SELECTION_COLUMNS`` (``only_*``, NULL: all) see it.

    Where all rows of a deal have the same value (``same_*``), choosing it or all
    keeps the same rows, and the deal is built for the value alone.
    """
    states = rows.groupBy("deal_id", *SELECTION_COLUMNS).agg(
        F.max("row_seq").alias("row_seq"), F.max("amount_paid").alias("amount_paid"))
    deal = Window.partitionBy("deal_id")
    states = states.withColumns({f"same_{name}": F.coalesce(
        (F.min(name).over(deal) == F.max(name).over(deal)) & ~F.max(F.col(name).isNull()).over(deal), F.lit(False))
        for name in SELECTION_COLUMNS})
    for name in SELECTION_COLUMNS:
        once = F.col(name).isNull() | F.col(f"same_{name}")
        chosen = F.when(once, F.array(name)).otherwise(F.array(F.lit(None).cast("string"), name))
        states = states.select("*", F.explode(chosen).alias(f"only_{name}"))
    placed = F.when(F.col("stage").isNotNull(), F.struct("row_seq", "stage"))
    keys = [f"{part}_{name}" for part in ("only", "same") for name in SELECTION_COLUMNS]
    return states.groupBy("deal_id", *keys).agg(
        F.max(placed)["stage"].alias("stage"), F.coalesce(F.max("amount_paid"), F.lit(0.0)).alias("amount_paid"))


def deal_kpis_by_selection(rows: DataFrame) -> DataFrame:
    """The headline counts for every choice of manager, stage, source and campaign (NULL: all).

    A selection keeps the export rows with its values and judges each deal by
    those alone. Deals are counted as ``deal_selections`` gives them; the totals
    of values that a deal has throughout are then added to "all" as well.
    """
    keys = [f"{part}_{name}" for part in ("only", "same") for name in SELECTION_COLUMNS]
    totals = deal_selections(rows).groupBy(*keys).agg(*kpi_totals())
    for name in SELECTION_COLUMNS:
        value = F.col(f"only_{name}")
        chosen = F.when(F.col(f"same_{name}"), F.array(F.lit(None).cast("string"), value)).otherwise(F.array(value))
        totals = totals.select("*", F.explode(chosen).alias(name))
    counts = ["total_leads", "active", "lost", "real_paid", "formal_paid"]
    revenue = F.sum("total_revenue")
    return totals.groupBy(*SELECTION_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in counts],
        F.coalesce(F.try_divide(revenue, F.sum("real_paid")), F.lit(0.0)).alias("avg_payment"),
        revenue.alias("total_revenue"))


def real_paid_deals(deals: DataFrame) -> DataFrame:
    """Buyers' deals: Payment Done above the demo amount, neither trial nor demo."""
    return deals.filter(is_real_paid_deal())


def exclude_trial_demo(deals: DataFrame) -> DataFrame:
    """Deals whose trial and demo flags are both false."""
    return deals.filter(not_trial_or_demo())


def deals_by_month(deals: DataFrame) -> DataFrame:
    """Non-trial, non-demo deals per creation month; a NULL month is its own row."""
    return (exclude_trial_demo(deals).groupBy("created_month")
            .agg(F.count(F.lit(1)).alias("deals")))


FUNNEL_STEPS = ["Awareness", "Consideration", "Lost", "Conversion"]


def funnel(deals: DataFrame) -> DataFrame:
    """Four funnel steps with shares of the first and of the previous step.

    Steps are not nested: a lost deal with a payment is also converted, so the
    last step's share of the previous one can exceed 100.
    """
    stage = F.col("stage")
    conversion = (is_payment_done() | F.coalesce(F.col("amount_paid") > 0, F.lit(False))
                  | F.coalesce(F.col("is_trial"), F.lit(False))
                  | F.coalesce(F.col("is_demo_payment"), F.lit(False)))
    counts = deals.agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if(stage.isNull() | ~stage.isin(LOST, PAYMENT_DONE)).alias("c2"),
        F.count_if(F.coalesce(stage == LOST, F.lit(False))).alias("c3"),
        F.count_if(conversion).alias("c4"),
    )

    def pct(a: str, b: str) -> Column:
        return round_half_even(F.try_divide(F.col(a).cast("double"),
                                            F.col(b).cast("double")) * 100.0, 1)

    steps = []
    for i, name in enumerate(FUNNEL_STEPS, start=1):
        prev = F.lit(100.0) if i == 1 else pct(f"c{i}", f"c{i - 1}")
        steps.append(F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage_group"),
                              F.col(f"c{i}").alias("count"),
                              pct(f"c{i}", "c1").alias("percent_total"),
                              prev.alias("percent_step")))
    return counts.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


def top_sources(deals: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent lead sources among non-trial, non-demo deals."""
    counts = (exclude_trial_demo(deals).filter(F.col("source").isNotNull())
              .groupBy("source").agg(F.count(F.lit(1)).alias("deals")))
    return top_k(counts, "deals", "source", k)


def manager_deal_performance(rows: DataFrame) -> DataFrame:
    """Per manager over export rows (not deals): counts, response time, win rate."""
    amount = F.coalesce(F.col("amount_paid"), F.lit(0.0))
    stage = F.col("stage")
    agg = (rows.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(F.coalesce((stage == PAYMENT_DONE) & (amount > DEMO_AMOUNT_MAX),
                              F.lit(False))).alias("real_wins"),
        F.count_if(F.coalesce(stage == LOST, F.lit(False))).alias("lost"),
        F.avg("sla_hours").alias("avg_sla_hours"),
        F.avg("amount_paid").alias("avg_amount"),
    ))
    return agg.withColumn(
        "win_rate", round_half_even(F.col("real_wins") / F.col("total_deals") * 100.0, 1))


def manager_deal_leaderboard(rows: DataFrame, metric: str = "win_rate",
                             ascending: bool = False) -> DataFrame:
    """Managers ranked by a performance metric, NULLs last, ties by name."""
    return rank_by(manager_deal_performance(rows), metric, "manager", ascending)


def manager_deal_performance_by_deal(deals: DataFrame) -> DataFrame:
    """Per manager over collapsed deals: true per-deal wins, losses and win rate."""
    agg = (deals.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(is_real_sale()).alias("real_wins"),
        F.count_if(F.col("is_lost")).alias("lost"),
        F.avg("sla_hours").alias("avg_sla_hours"),
        F.avg("amount_paid").alias("avg_amount"),
    ))
    return agg.withColumn(
        "win_rate", round_half_even(F.col("real_wins") / F.col("deals") * 100.0, 1))


def monthly_revenue(deals: DataFrame) -> DataFrame:
    """Real paid deals and revenue per creation month."""
    return (real_paid_deals(deals).groupBy("created_month").agg(
        F.count(F.lit(1)).alias("paid_deals"),
        F.sum("amount_paid").alias("revenue"),
        F.avg("amount_paid").alias("avg_payment")))


def repeat_buyers(deals: DataFrame, min_deals: int = 2) -> DataFrame:
    """Contacts with at least ``min_deals`` real paid deals."""
    return (deals.filter(is_real_paid_deal() & F.col("contact").isNotNull())
            .groupBy("contact").agg(
                F.count(F.lit(1)).alias("deals"),
                F.sum("amount_paid").alias("revenue"),
                F.count_distinct("product").alias("products"),
                F.min("created_time").alias("first_created"),
                F.max("created_time").alias("last_created"))
            .filter(F.col("deals") >= min_deals))


def response_time_by_source(deals: DataFrame, fast_hours: float = 2.0,
                            slow_hours: float = 24.0) -> DataFrame:
    """First-response time per lead source and how it relates to winning."""
    sla = F.col("sla_hours")
    fast = F.coalesce(sla < fast_hours, F.lit(False))
    slow = F.coalesce(sla > slow_hours, F.lit(False))
    agg = (deals.filter(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(sla).alias("with_sla"),
        F.avg(sla).alias("avg_sla_hours"),
        F.count_if(fast).alias("fast"),
        F.count_if(fast & F.col("is_won")).alias("fast_won"),
        F.count_if(slow).alias("slow"),
        F.count_if(slow & F.col("is_won")).alias("slow_won"),
    ))
    return agg.select(
        "source", "deals", "with_sla", "avg_sla_hours",
        safe_pct("fast", "with_sla").alias("within_2h_pct"),
        safe_pct("fast_won", "fast").alias("won_fast_pct"),
        safe_pct("slow_won", "slow").alias("won_slow_pct"))


def source_month_conversion(deals: DataFrame) -> DataFrame:
    """Leads, real paid deals, revenue and conversion per source and month."""
    real = is_real_sale()
    agg = (deals.filter(F.col("source").isNotNull() & F.col("created_month").isNotNull())
           .groupBy("source", "created_month").agg(
               F.count(F.lit(1)).alias("leads"),
               F.count_if(real).alias("real_paid"),
               F.coalesce(F.sum(F.when(real, F.col("amount_paid"))), F.lit(0.0))
               .alias("revenue")))
    return agg.withColumn("conversion_pct",
                          F.col("real_paid") / F.col("leads") * 100.0)


def source_funnel(deals: DataFrame) -> DataFrame:
    """The funnel steps per lead source (steps not nested, as in ``funnel``)."""
    stage = F.col("stage")
    converted = (is_payment_done() | F.coalesce(F.col("amount_paid") > 0, F.lit(False))
                 | F.coalesce(F.col("is_trial"), F.lit(False))
                 | F.coalesce(F.col("is_demo_payment"), F.lit(False)))
    agg = (deals.filter(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(stage.isNull() | ~stage.isin(LOST, PAYMENT_DONE)).alias("active"),
        F.count_if(F.coalesce(stage == LOST, F.lit(False))).alias("lost"),
        F.count_if(converted).alias("converted"),
        F.count_if(is_real_sale()).alias("real_paid")))
    return agg.withColumn("conversion_pct", F.col("converted") / F.col("leads") * 100.0)


def manager_response_leaderboard(deals: DataFrame, fast_hours: float = 2.0) -> DataFrame:
    """Managers ranked by the share of their leads answered within ``fast_hours``.

    The share counts deals with a known response time; win rate is the share
    of all the manager's deals that are won.
    """
    sla = F.col("sla_hours")
    agg = (deals.filter(F.col("manager").isNotNull()).groupBy("manager").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(sla).alias("with_sla"),
        F.count_if(F.coalesce(sla < fast_hours, F.lit(False))).alias("fast"),
        F.avg(sla).alias("avg_sla_hours"),
        F.count_if(F.col("is_won")).alias("won")))
    board = agg.select(
        "manager", "deals", "with_sla", "avg_sla_hours",
        safe_pct("fast", "with_sla").alias("within_2h_pct"),
        (F.col("won") / F.col("deals") * 100.0).alias("win_rate"))
    return rank_by(board, "within_2h_pct", "manager")


def manager_expected_wins(deals: DataFrame) -> DataFrame:
    """Each manager's wins beside those that their mix of sources and products brings on average.

    A deal's expected win is the share of won deals among all with its source
    and product. Deals are counted per source, product and manager first, so no
    busy source travels row by row.
    """
    cells = deals.groupBy("source", "product", "manager").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("is_won").alias("wins"))
    peers = cells.groupBy(F.col("source").alias("peer_source"), F.col("product").alias("peer_product")).agg(
        (F.sum("wins") / F.sum("deals")).alias("chance"))
    same = F.col("source").eqNullSafe(F.col("peer_source")) & F.col("product").eqNullSafe(F.col("peer_product"))
    totals = (cells.where("manager IS NOT NULL").join(peers, same).groupBy("manager").agg(
        F.sum("deals").alias("deals"), F.sum("wins").alias("wins"),
        F.sum(F.col("deals") * F.col("chance")).alias("expected_wins")))
    return totals.withColumn("ratio", F.try_divide(F.col("wins").cast("double"), F.col("expected_wins")))


def open_deal_forecast(rows: DataFrame, deals: DataFrame) -> DataFrame:
    """Offered and expected revenue of each manager's open deals.

    A stage's chance is the share of won deals among the closed ones that had
    it on any export row. Deals without a stage, or with one that no closed
    deal had, take the share among all closed deals.
    """
    closed = deals.where(~F.col("is_active")).select("deal_id", F.col("is_won").cast("double").alias("won"))
    passed = rows.where("stage IS NOT NULL").select("deal_id", "stage").distinct()
    chances = passed.join(closed, "deal_id").groupBy("stage").agg(F.avg("won").alias("chance"))
    usual = closed.agg(F.coalesce(F.avg("won"), F.lit(0.0))).scalar()
    open_deals = deals.where("is_active").groupBy("manager", "stage").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("offer_total").alias("value"))
    return open_deals.join(chances, "stage", "left").groupBy("manager").agg(
        F.sum("deals").alias("open_deals"), F.sum("value").alias("open_value"),
        F.sum(F.col("value") * F.coalesce("chance", usual)).alias("expected_revenue"))
