"""Physical plans: built-in expressions only, no cross products, pruned scans."""

import contextlib
import io

import pytest
from salescope.plans import activity, calls, deals, geo, marketing, quality, sequences
from tests.conftest import data_dir

PURE_JOBS = {
    "deal_kpis": deals.deal_kpis, "filtered_deal_kpis": deals.filtered_deal_kpis,
    "funnel": deals.funnel, "top_sources": deals.top_sources,
    "manager_deal_leaderboard": deals.manager_deal_leaderboard,
    "call_kpis": calls.call_kpis, "calls_by_weekday": calls.calls_by_weekday,
    "call_type_mix": calls.call_type_mix,
    "manager_call_performance": calls.manager_call_performance,
    "unit_economics": marketing.unit_economics,
    "product_economics": marketing.product_economics,
    "budget_revenue_share": marketing.budget_revenue_share,
    "product_ratio_scale": marketing.product_ratio_scale,
    "campaign_month_return": marketing.campaign_month_return,
    "cap_top_cities": geo.cap_top_cities, "geo_points": geo.geo_points,
    "stage_transitions": sequences.stage_transitions,
    "late_export_rows": sequences.late_export_rows,
    "deal_call_activity": activity.deal_call_activity,
    "manager_scorecard": activity.manager_scorecard,
    "deal_rows_profile": quality.deal_rows_profile,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_no_python_or_cross_product(spark, name):
    plan = plan_of(PURE_JOBS[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_period_and_source_filters_reach_the_scan(spark):
    plan = plan_of(deals.filtered_deal_kpis(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(source,Search Ads)" in p and "GreaterThanOrEqual(created_time" in p
               for p in pushed), pushed


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(deals.deal_kpis(spark, data_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("campaign" not in s and "contact" not in s for s in schema)


def test_period_selection_prunes_curated_partitions(spark):
    from salescope.operators.selection import filter_period
    from salescope.sources import output_root
    d = data_dir("sf0.001")
    deals.load_deal_rows_table(spark, d)
    table = spark.read.parquet(output_root(spark, d, "curated_rows"))
    selected = filter_period(table, "2024-01", "2024-03", ts_col="created_time",
                             month_col="created_month")
    plan = plan_of(selected)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("created_month" in f and "2024-01" in f for f in filters), filters
    months = {r.created_month for r in selected.select("created_month").distinct().collect()}
    assert months <= {"2024-01", "2024-02", "2024-03"} and months
