"""Marketing report jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import attribution as A
from salescope.operators import deals as D
from salescope.operators import marketing as M
from salescope.operators.selection import filter_equals, filter_period
from salescope.session import scratch_dir
from salescope.sources import load_deal_rows
from salescope.sources.tables import write_and_read


class MarketingFrames:
    """The lazily built frames of one marketing selection, shared by the jobs.

    Every attribute is a DataFrame derived from the same (filtered) export
    rows; nothing runs until a job triggers an action.
    """

    def __init__(self, rows: DataFrame, deals: DataFrame | None = None):
        self.rows = rows
        self.deals = deals if deals is not None else D.collapse_deals(rows)
        self.spend = M.campaign_month_spend(rows)
        self.paid = M.paid_deals(rows)
        self.effective = M.effective_spend(self.spend, self.paid)
        self.units = M.unit_economics(self.deals, self.effective, "effective_spend")
        self.sales = M.product_sales(self.deals)
        self.pairs = M.product_campaign_revenue(self.deals)
        self.first_spend = M.campaign_first_spend(rows)
        self.product_spend = M.product_campaign_spend(self.pairs, self.first_spend)
        self.allocation = M.allocate_spend(self.sales, self.product_spend, self.effective)
        self.economics = M.product_economics(self.sales, self.allocation)


def select_rows(rows: DataFrame, source: str | None = None, campaign: str | None = None,
                education_type: str | None = None, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Marketing selection on export rows (applied before any layer is built)."""
    rows = filter_period(rows, start, end, ts_col="created_time", month_col="created_month")
    return filter_equals(rows, source=source, campaign=campaign, education_type=education_type)


def frames(spark: SparkSession, data_dir: str) -> MarketingFrames:
    """The marketing frames of the whole export."""
    return MarketingFrames(load_deal_rows(spark, data_dir))


def product_frames(spark: SparkSession, data_dir: str) -> MarketingFrames:
    """The same frames over a written deal table: the product jobs use the collapsed
    deals in several branches, which would each collapse the export again."""
    rows = load_deal_rows(spark, data_dir)
    return MarketingFrames(rows, written_deals(spark, rows))


def written_deals(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The collapsed deals as a table for jobs that read them several times."""
    return write_and_read(spark, D.collapse_deals(rows), f"{scratch_dir(spark, 'deals')}/deals")


def campaign_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend layer: mean spend, summed impressions and clicks per month, source and campaign."""
    return frames(spark, data_dir).spend


def paid_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid layer: per paid deal its first attributes and summed payment."""
    return frames(spark, data_dir).paid


def campaign_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct buyers and deals per campaign month."""
    return M.campaign_month_sales(frames(spark, data_dir).paid)


def product_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct buyers and deals per product of paid deals."""
    return M.product_paid_totals(frames(spark, data_dir).paid)


def effective_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of campaign months that produced a paid deal, and all spend."""
    return frames(spark, data_dir).effective


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit economics with order-value-dependent cost of goods, charged with effective spend."""
    return frames(spark, data_dir).units


def unit_economics_fixed_cogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed 30 % cost of goods plus 50 per transaction, charged with all spend."""
    f = frames(spark, data_dir)
    return M.unit_economics(f.deals, f.effective, "total_spend", dynamic_cogs=False)


def filtered_unit_economics(spark: SparkSession, data_dir: str,
                            source: str | None = "Social Ads", start: str | None = "2024-01",
                            end: str | None = "2024-12", campaign: str | None = None,
                            education_type: str | None = None) -> DataFrame:
    """Unit economics of one source and period, filters applied to export rows first."""
    rows = select_rows(load_deal_rows(spark, data_dir), source, campaign, education_type,
                       start, end)
    return MarketingFrames(rows).units


def per_customer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer waterfall: revenue, cost of goods, acquisition cost, margin."""
    return M.per_customer_breakdown(frames(spark, data_dir).units)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product of real paid deals: customers, transactions, revenue, mean transaction."""
    return frames(spark, data_dir).sales


def product_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of real paid deals per product, source and campaign."""
    return frames(spark, data_dir).pairs


def campaign_first_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """First recorded spend of each source and campaign."""
    return frames(spark, data_dir).first_spend


def product_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the first spend of every campaign that sold it."""
    return frames(spark, data_dir).product_spend


def allocate_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective spend spread over products by campaign weights (revenue share without weights)."""
    return product_frames(spark, data_dir).allocation


def product_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product unit economics, efficiency class and ROI rank."""
    return product_frames(spark, data_dir).economics


def top_products_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 products with the most allocated spend, ranked."""
    return M.top_products_by_spend(product_frames(spark, data_dir).allocation)


def budget_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of effective spend and of total revenue."""
    f = product_frames(spark, data_dir)
    return M.budget_revenue_share(f.economics, f.effective, f.units)


def product_ratio_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's LTV/CAC scaled to a marker size between 30 and 90."""
    econ = product_frames(spark, data_dir).economics.select("product", "ltv_cac")
    return M.minmax_scale(econ, "ltv_cac")


def campaign_month_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against paid revenue with ROAS for every campaign month."""
    f = frames(spark, data_dir)
    return M.campaign_month_return(f.spend, M.campaign_month_sales(f.paid))


def source_month_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, revenue, deals and ROAS per spend month and source."""
    f = frames(spark, data_dir)
    return M.source_month_return(f.spend, M.campaign_month_sales(f.paid))


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months that the leads created in a month need to earn back that month's ad spend."""
    data = product_frames(spark, data_dir)
    return M.cohort_payback(data.deals, data.spend)


def campaign_sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales credited to the campaigns that brought the buyer in: by first, last and every touch."""
    return A.campaign_sales_credit(written_deals(spark, load_deal_rows(spark, data_dir)))


def unusual_campaign_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign months with their usual spend and whether they left its range."""
    return M.unusual_campaign_months(M.campaign_month_spend(load_deal_rows(spark, data_dir)))
