"""The four reports as long tables, and the job that refreshes all of them.

A report is a set of small result frames stacked as
``(section, key, metric, value)`` rows. Each report builder takes the export
rows and the selection a user makes in the report's controls; the builders
collapse deals once and write that deal table before the sections read it,
so the widest shuffle of a report runs once however many sections use it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import calls as C
from salescope.operators import deals as D
from salescope.operators import geo as G
from salescope.operators import marketing as M
from salescope.operators import quality as Q
from salescope.operators.selection import filter_equals, filter_period
from salescope.plans.marketing import MarketingFrames, select_rows
from salescope.sources import (curate_calls, curate_deal_rows, curate_geo, output_root,
                               read_calls, read_deal_rows, read_geo)
from salescope.sources.exports import CURATED_CALL_COLUMNS, CURATED_GEO_COLUMNS
from salescope.sources.tables import write_and_read

REPORT_COLUMNS = ["section", "key", "metric", "value"]


def long_rows(df: DataFrame, section: str, key: Column | str, metrics: list[str]) -> DataFrame:
    """Stack ``metrics`` of every row of ``df`` as (section, key, metric, value)."""
    key_col = F.col(key) if isinstance(key, str) else key
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return (df.select(F.lit(section).alias("section"), key_col.cast("string").alias("key"),
                      F.explode(cells).alias("c"))
            .select("section", "key", "c.metric", "c.value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _persisted(spark: SparkSession, df: DataFrame, path: str | None) -> DataFrame:
    """Write an intermediate table and continue from it, or keep it lazy."""
    return write_and_read(spark, df, path) if path else df


# --- deals --------------------------------------------------------------------

def deals_sections(rows: DataFrame, manager: str | None = None, stage: str | None = None,
                   source: str | None = None, campaign: str | None = None,
                   start: str | None = None, end: str | None = None,
                   metric: str = "win_rate", ascending: bool = False,
                   deals_path: str | None = None) -> dict[str, DataFrame]:
    """Sections of the deal report. Filters apply to rows before the collapse;
    the manager leaderboard always reads all rows."""
    selected = filter_period(rows, start, end, ts_col="created_time", month_col="created_month")
    selected = filter_equals(selected, manager=manager, stage=stage, source=source,
                             campaign=campaign)
    deals = _persisted(rows.sparkSession, D.collapse_deals(selected), deals_path)
    return {
        "kpis": D.deal_kpis(deals),
        "by_month": D.deals_by_month(deals),
        "funnel": D.funnel(deals),
        "top_sources": D.top_sources(deals),
        "managers": D.manager_deal_leaderboard(rows, metric, ascending),
    }


def deals_long(s: dict[str, DataFrame]) -> DataFrame:
    """Stack the deal report sections as (section, key, metric, value)."""
    return _union([
        long_rows(s["kpis"], "kpis", F.lit("all"), s["kpis"].columns),
        long_rows(s["by_month"], "by_month", "created_month", ["deals"]),
        long_rows(s["funnel"], "funnel", "stage_group",
                  ["count", "percent_total", "percent_step"]),
        long_rows(s["top_sources"], "top_sources", "source", ["rank", "deals"]),
        long_rows(s["managers"], "managers", "manager",
                  ["position", "total_deals", "real_wins", "lost", "avg_sla_hours",
                   "avg_amount", "win_rate"]),
    ])


# --- calls ----------------------------------------------------------------------

def calls_sections(calls: DataFrame, manager: str | None = None, call_type: str | None = None,
                   mode: str = "all", start: str | None = None, end: str | None = None,
                   time_mode: str = "month", ascending: bool = False) -> dict[str, DataFrame]:
    """Sections of the call report over one filtered call frame."""
    selected = filter_period(calls, start, end, month_col="call_month")
    selected = C.filter_call_duration(filter_equals(selected, manager=manager,
                                                    call_type=call_type), mode)
    trend = (C.calls_by_month(selected) if time_mode == "month"
             else C.calls_by_weekday(selected))
    return {
        "kpis": C.call_kpis(selected),
        "by_hour": C.calls_by_hour(selected),
        "trend": trend,
        "types": C.call_type_mix(selected),
        "managers": C.manager_call_performance(selected, ascending),
    }


def calls_long(s: dict[str, DataFrame], time_mode: str = "month") -> DataFrame:
    """Stack the call report sections as (section, key, metric, value)."""
    trend = (long_rows(s["trend"], "by_month", "call_month", ["calls"]) if time_mode == "month"
             else long_rows(s["trend"], "by_weekday", "call_weekday", ["calls"]))
    return _union([
        long_rows(s["kpis"], "kpis", F.lit("all"), s["kpis"].columns),
        long_rows(s["by_hour"], "by_hour", "call_hour", ["calls"]),
        trend,
        long_rows(s["types"], "types", "call_type", ["calls", "pct"]),
        long_rows(s["managers"], "managers", "manager",
                  ["position", "total_calls", "avg_duration", "meaningful_share"]),
    ])


# --- marketing ------------------------------------------------------------------

PRODUCT_METRICS = ["position", "customers", "transactions", "revenue", "avg_transaction",
                   "marketing_spend", "cpa", "aov", "apc", "ltv", "ltv_cac", "cogs_rate",
                   "total_cogs", "gross_margin", "contribution", "roi"]


def marketing_sections(rows: DataFrame, source: str | None = None,
                       campaign: str | None = None, education_type: str | None = None,
                       start: str | None = None, end: str | None = None,
                       deals_path: str | None = None) -> dict[str, DataFrame]:
    """Sections of the marketing report; filters apply to export rows first."""
    selected = select_rows(rows, source, campaign, education_type, start, end)
    deals = _persisted(rows.sparkSession, D.collapse_deals(selected), deals_path)
    return marketing_sections_from(selected, deals)


def marketing_long(s: dict[str, DataFrame]) -> DataFrame:
    """Stack the marketing report sections as (section, key, metric, value)."""
    return _union([
        long_rows(s["kpis"], "kpis", F.lit("all"), M.UNIT_COLUMNS + ["effective_spend"]),
        long_rows(s["breakdown"], "breakdown", "item", ["value"]),
        long_rows(s["products"], "products", "product",
                  PRODUCT_METRICS + ["budget_pct", "revenue_pct", "size"]),
        long_rows(s["top_spend"], "top_spend", "product", ["rank"]),
    ])


# --- geography -------------------------------------------------------------------

def geo_sections(geo: DataFrame, country: str | None = "Germany", level: str | None = None,
                 source: str | None = None, month: str | None = None,
                 mode: str = "static") -> dict[str, DataFrame]:
    """Sections of the geography report: KPIs and map centre of the capped
    selection, and the map points."""
    capped = G.cap_top_cities(G.filter_geo(geo, country, level, source, month, mode))
    if country is None:
        center = geo.sparkSession.range(1).select(
            F.lit(G.WORLD_CENTER[0]).alias("lat"), F.lit(G.WORLD_CENTER[1]).alias("lng"))
    else:
        center = G.geo_center(capped)
    label = G.point_label(month if mode == "static" else None)
    points = G.geo_points(capped, mode, label=label)
    return {"kpis": G.geo_kpis(capped), "center": center, "points": points}


def geo_long(s: dict[str, DataFrame]) -> DataFrame:
    """Stack the geography KPIs and map centre as (section, key, metric, value)."""
    return _union([
        long_rows(s["kpis"], "kpis", F.lit("all"),
                  ["cities", "deals", "successes", "revenue", "conversion_pct"]),
        long_rows(s["center"], "center", F.lit("all"), ["lat", "lng"]),
    ])


# --- jobs --------------------------------------------------------------------------

def _write_report(spark: SparkSession, long: DataFrame, path: str) -> DataFrame:
    """Write a report's table partitioned by section and return it."""
    return write_and_read(spark, long.select(*REPORT_COLUMNS), path,
                          partition_by=["section"]).select(*REPORT_COLUMNS)


def _selection_name(**selection) -> str:
    """A folder name for a selection, so that reports of two selections can coexist."""
    chosen = sorted((name, str(value)) for name, value in selection.items() if value is not None)
    return hashlib.sha256(repr(chosen).encode()).hexdigest()[:16]


def deals_report(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """The deal report for a selection, written partitioned by section."""
    root = output_root(spark, data_dir, "reports", _selection_name(**selection))
    rows = curate_deal_rows(read_deal_rows(spark, data_dir))
    s = deals_sections(rows, deals_path=f"{root}/deals_selected_deals", **selection)
    return _write_report(spark, deals_long(s), f"{root}/deals")


def calls_report(spark: SparkSession, data_dir: str, time_mode: str = "month",
                 **selection) -> DataFrame:
    """The call report for a selection (month or weekday trend), written by section."""
    root = output_root(spark, data_dir, "reports", _selection_name(time_mode=time_mode, **selection))
    calls = curate_calls(read_calls(spark, data_dir))
    s = calls_sections(calls, time_mode=time_mode, **selection)
    return _write_report(spark, calls_long(s, time_mode), f"{root}/calls")


def marketing_report(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """The marketing report for a selection, written partitioned by section."""
    root = output_root(spark, data_dir, "reports", _selection_name(**selection))
    rows = curate_deal_rows(read_deal_rows(spark, data_dir))
    s = marketing_sections(rows, deals_path=f"{root}/marketing_selected_deals", **selection)
    return _write_report(spark, marketing_long(s), f"{root}/marketing")


def geo_report(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """The geography report for a selection; map points are written beside it."""
    root = output_root(spark, data_dir, "reports", _selection_name(**selection))
    geo = curate_geo(read_geo(spark, data_dir))
    s = geo_sections(geo, **selection)
    write_and_read(spark, s["points"], f"{root}/geo_points")
    return _write_report(spark, geo_long(s), f"{root}/geo")


def refresh_all_reports(spark: SparkSession, data_dir: str,
                        run_date: str | None = None) -> DataFrame:
    """Entry job: curated tables, quarantine tables and all four reports.

    Everything lands under ``run_date=<date>`` of the output folder and is
    written with overwrite, so re-running a day replaces that day's outputs.
    The reports read the curated tables written in the same run.
    """
    run_date = run_date or dt.date.today().isoformat()
    root = output_root(spark, data_dir, "refresh", f"run_date={run_date}")
    raw_rows = read_deal_rows(spark, data_dir)
    raw_calls = read_calls(spark, data_dir)

    # Curated tables are partitioned by month so later selections prune them.
    rows = write_and_read(spark, curate_deal_rows(raw_rows), f"{root}/curated_rows",
                          partition_by=["created_month"])
    calls = write_and_read(spark, curate_calls(raw_calls).select(*CURATED_CALL_COLUMNS),
                           f"{root}/curated_calls", partition_by=["call_month"])
    geo = write_and_read(spark, curate_geo(read_geo(spark, data_dir))
                         .select(*CURATED_GEO_COLUMNS), f"{root}/curated_geo")
    write_and_read(spark, Q.quarantine_deal_rows(raw_rows), f"{root}/quarantine_rows")
    write_and_read(spark, Q.quarantine_calls(raw_calls), f"{root}/quarantine_calls")
    deals = write_and_read(spark, D.collapse_deals(rows).select(*D.DEAL_COLUMNS),
                           f"{root}/deals")

    # The default selection has no filter, so the deal table serves it as is.
    ds = {**_deal_sections_from(deals), "managers": D.manager_deal_leaderboard(rows)}
    gs = geo_sections(geo)
    write_and_read(spark, gs["points"], f"{root}/report_geo_points")
    reports = {
        "deals": _write_report(spark, deals_long(ds), f"{root}/report_deals"),
        "calls": _write_report(spark, calls_long(calls_sections(calls)), f"{root}/report_calls"),
        "marketing": _write_report(spark, marketing_long(marketing_sections_from(rows, deals)),
                                   f"{root}/report_marketing"),
        "geo": _write_report(spark, geo_long(gs), f"{root}/report_geo"),
    }
    return _union([df.select(F.lit(name).alias("report"), *REPORT_COLUMNS)
                   for name, df in reports.items()])


def _deal_sections_from(deals: DataFrame) -> dict[str, DataFrame]:
    return {"kpis": D.deal_kpis(deals), "by_month": D.deals_by_month(deals),
            "funnel": D.funnel(deals), "top_sources": D.top_sources(deals)}


def marketing_sections_from(rows: DataFrame, deals: DataFrame) -> dict[str, DataFrame]:
    """Marketing sections for the default selection over an existing deal table."""
    f = MarketingFrames(rows, deals)
    kpis = f.units.withColumn("effective_spend", f.effective.select("effective_spend").scalar())
    share = M.budget_revenue_share(f.economics, f.effective, f.units)
    size = M.minmax_scale(f.economics.select("product", "ltv_cac"), "ltv_cac")
    products = (f.economics.join(share, "product", "left")
                .join(size.select("product", "size"), "product", "left"))
    return {"kpis": kpis, "breakdown": M.per_customer_breakdown(f.units),
            "products": products, "top_spend": M.top_products_by_spend(f.allocation)}
