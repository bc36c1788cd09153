"""Report wiring: selections reach the sections, re-runs replace their outputs."""

import os

from pyspark.sql import functions as F

from salescope.plans import calls as PC
from salescope.plans import deals as PD
from salescope.plans import reports
from salescope.sources import output_root
from tests.conftest import data_dir


def test_deals_report_filters_match_filtered_kpis(spark):
    d = data_dir("sf0.001")
    report = reports.deals_report(spark, d, source="Search Ads", start="2024-01", end="2024-06")
    kpis = {r.metric: r.value for r in report.filter("section = 'kpis'").collect()}
    want = PD.filtered_deal_kpis(spark, d).collect()[0].asDict()
    assert kpis.keys() == want.keys()
    for k, v in want.items():
        assert abs(kpis[k] - v) < 1e-9
    # The manager leaderboard ignores the selection.
    managers = report.filter("section = 'managers' and metric = 'total_deals'")
    assert managers.agg(F.sum("value")).collect()[0][0] == \
        PD.load_deal_rows_table(spark, d).filter("manager is not null").count()


def test_calls_report_selection_and_weekday_trend(spark):
    d = data_dir("sf0.001")
    report = reports.calls_report(spark, d, call_type="Outbound", start="2024-01",
                                  end="2024-06", time_mode="weekday")
    kpis = {r.metric: r.value for r in report.filter("section = 'kpis'").collect()}
    want = PC.filtered_call_kpis(spark, d).collect()[0].asDict()
    assert kpis == {k: float(v) for k, v in want.items()}
    assert report.filter("section = 'by_weekday'").count() == 7


def test_refresh_twice_replaces_outputs(spark):
    d = data_dir("sf0.001")
    first = sorted(map(tuple, reports.refresh_all_reports(spark, d, "2030-01-01").collect()),
                   key=str)
    second = sorted(map(tuple, reports.refresh_all_reports(spark, d, "2030-01-01").collect()),
                    key=str)
    assert first == second
    root = output_root(spark, d, "refresh", "run_date=2030-01-01")
    assert spark.read.parquet(os.path.join(root, "curated_rows")).count() == \
        spark.read.parquet(os.path.join(d, "deal_rows.parquet")).count()
    assert {r[0] for r in first} == {"deals", "calls", "marketing", "geo"}


def test_command_line_report(spark, capsys):
    from salescope.__main__ import main
    assert main(["report", "calls", data_dir("sf0.001"), "--call-type", "Outbound",
                 "--start", "2024-01", "--end", "2024-06"]) == 0
    assert "report:" in capsys.readouterr().out


def test_refresh_rows_equal_the_single_reports(spark):
    d = data_dir("sf0.001")
    all_rows = reports.refresh_all_reports(spark, d, "2030-01-02")
    for name, job in (("deals", reports.deals_report), ("geo", reports.geo_report),
                      ("calls", reports.calls_report)):
        mine = sorted(map(tuple, all_rows.filter(F.col("report") == name)
                          .drop("report").collect()), key=str)
        single = sorted(map(tuple, job(spark, d).collect()), key=str)
        assert len(mine) == len(single)
        for a, b in zip(mine, single):
            assert a[:3] == b[:3]
            assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) <= 1e-9 * max(1, abs(b[3]))
