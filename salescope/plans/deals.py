"""Deal report jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import attribution as A
from salescope.operators import deals as D
from salescope.operators.selection import filter_equals, filter_period
from salescope.sources import load_deal_rows, output_root
from salescope.sources.exports import CURATED_ROW_COLUMNS
from salescope.sources.tables import write_and_read


def deals_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed deals of the whole export."""
    return D.collapse_deals(load_deal_rows(spark, data_dir))


def load_deal_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated row table: declared schema, coerced measures, month and paid flag.

    Partitioned by creation month, so period selections read only their months.
    """
    rows = load_deal_rows(spark, data_dir)
    table = write_and_read(spark, rows, output_root(spark, data_dir, "curated_rows"),
                           partition_by=["created_month"])
    return table.select(*CURATED_ROW_COLUMNS)


def collapse_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal table: one row per deal, written keyed by deal_id."""
    deals = deals_of(spark, data_dir).select(*D.DEAL_COLUMNS)
    # The aggregation already hash-partitions by deal_id; sorting within those
    # partitions clusters each file by deal_id (cheap lookups and merges)
    # without another shuffle.
    deals = deals.sortWithinPartitions("deal_id")
    return write_and_read(spark, deals, output_root(spark, data_dir, "deals"))


def deal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, active, lost, real and formal paid with shares; mean and total real payment."""
    return D.deal_kpis(deals_of(spark, data_dir))


def filtered_deal_kpis(spark: SparkSession, data_dir: str, start: str = "2024-01",
                       end: str = "2024-06", source: str | None = "Search Ads",
                       manager: str | None = None, stage: str | None = None,
                       campaign: str | None = None) -> DataFrame:
    """Deal KPIs of a selection; filters apply to export rows before the collapse."""
    rows = load_deal_rows(spark, data_dir)
    rows = filter_period(rows, start, end, ts_col="created_time")
    rows = filter_equals(rows, manager=manager, stage=stage, source=source, campaign=campaign)
    return D.deal_kpis(D.collapse_deals(rows))


def deals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-trial, non-demo deals per creation month (NULL month kept)."""
    return D.deals_by_month(deals_of(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awareness, Consideration, Lost and Conversion with shares of the first and previous step."""
    return D.funnel(deals_of(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent lead sources of non-trial, non-demo deals, ranked."""
    return D.top_sources(deals_of(spark, data_dir))


def manager_deal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager over export rows: rows, real wins, losses, mean response hours and amount, win
    rate.
    """
    return D.manager_deal_performance(load_deal_rows(spark, data_dir))


def manager_deal_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """manager_deal_performance ranked by win rate (NULLs last, ties by name)."""
    return D.manager_deal_leaderboard(load_deal_rows(spark, data_dir))


def manager_deal_performance_by_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager over collapsed deals: deals, wins, losses, mean response and amount, win rate.
    """
    return D.manager_deal_performance_by_deal(deals_of(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real paid deals, revenue and mean payment per creation month."""
    return D.monthly_revenue(deals_of(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with two or more real paid deals: count, revenue, products, first and last
    purchase.
    """
    return D.repeat_buyers(deals_of(spark, data_dir))


def response_time_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: deals, response-time coverage and mean, share answered within 2 h, win shares of
    fast and slow leads.
    """
    return D.response_time_by_source(deals_of(spark, data_dir))


def source_month_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, real paid deals, revenue and conversion per source and creation month."""
    return D.source_month_conversion(deals_of(spark, data_dir))


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel steps and conversion share per lead source."""
    return D.source_funnel(deals_of(spark, data_dir))


def manager_response_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers ranked by share of leads answered within 2 hours, with win rate."""
    return D.manager_response_leaderboard(deals_of(spark, data_dir))


def manager_expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers' wins beside what their mix of lead sources and products brings on average."""
    return D.manager_expected_wins(deals_of(spark, data_dir))


def open_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to expect from each manager's open deals, by how often their stage led to a win."""
    rows = load_deal_rows(spark, data_dir)
    return D.open_deal_forecast(rows, D.collapse_deals(rows))


def deal_kpis_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs of every filter combination, written for lookup by selection."""
    return write_and_read(spark, D.deal_kpis_by_selection(load_deal_rows(spark, data_dir)),
                          output_root(spark, data_dir, "deal_kpis_by_selection"))


def next_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which course buyers take after each course, with its share and mean days until then."""
    return A.next_course(deals_of(spark, data_dir))
