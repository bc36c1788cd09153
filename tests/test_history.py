"""Laws of the deal history and of what is derived from it, and small cases (all values made up)."""

from collections import Counter
from datetime import datetime

import pytest

from salescope.operators import attribution as A
from salescope.operators import deals as D
from salescope.operators import marketing as M
from salescope.plans import deals
from salescope.sources import curate_deal_rows
from tests.builders import raw_deal_rows
from tests.conftest import data_dir
from tests.test_plans import plan_of

AT = [datetime(2024, 1, day) for day in range(1, 32)]


def exported(spark, states):
    """Deal 1 with one row per (day, stage, manager, amount), in export order."""
    rows = [(seq, 1, "2024-01-01", manager, "c1", stage, "S", "A", "Web", amount, False, False, None, None)
            for seq, (_, stage, manager, amount) in enumerate(states)]
    return curate_deal_rows(raw_deal_rows(spark, rows, [AT[day - 1] for day, *_ in states]))


def sold(spark, deals):
    """Deals from (contact, campaign, day, amount); those with an amount are sales."""
    return spark.createDataFrame(
        [(k, contact, campaign, AT[day - 1] if day else None, amount or 0.0, "Payment Done" if amount else "Lost", False, False)
         for k, (contact, campaign, day, amount) in enumerate(deals)],
        "deal_id long, contact string, campaign string, created_time timestamp_ntz, amount_paid double, stage string, "
        "is_trial boolean, is_demo_payment boolean")


def test_sales_credit_orders_contacts_with_few_deals_without_a_summary(spark):
    credit = A.campaign_sales_credit(sold(spark, [("c1", "A", 1, None), ("c1", "B", 3, 90.0)]))
    assert len(credit.collect()) == 2
    ran = plan_of(credit).split("== Initial Plan ==")[0]
    assert "Join" not in ran and ran.count("- Exchange") == 3


def test_selections_equal_filtered_kpis(spark):
    table = deals.deal_kpis_by_selection(spark, data_dir("sf0.001"))
    names, kpis = table.columns[:4], table.columns[4:]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in table.collect()}
    plain = deals.deal_kpis(spark, data_dir("sf0.001")).select(*kpis).first()
    assert found[None, None, None, None] == pytest.approx(tuple(plain))
    for chosen in sorted(found, key=str)[::len(found) // 6]:
        one = deals.filtered_deal_kpis(spark, data_dir("sf0.001"), start=None, end=None, **dict(zip(names, chosen)))
        assert found[chosen] == pytest.approx(tuple(one.select(*kpis).first()))
    assert all(r[0] == sum(r[1:5]) for r in found.values())


def test_selections_build_a_deal_anew_only_where_its_rows_differ(spark):
    rows = spark.createDataFrame(
        [(1, 1, "M", "Lost", "S", "C", 5.0), (1, 2, "M", "Lost", "S", "C", None),
         (2, 3, "M", "New Lead", "S", None, None), (2, 4, "M", "Payment Done", "S", "C", 50.0)],
        "deal_id long, row_seq long, manager string, stage string, source string, campaign string, amount_paid double")
    assert Counter(r.deal_id for r in D.deal_selections(rows).collect()) == {1: 1, 2: 5}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in D.deal_kpis_by_selection(rows).collect()}
    assert len(got) == 2 * 2 * (4 + 3)
    assert got[None, None, None, None] == got["M", None, "S", None] == (2, 0, 1, 1, 0, 50.0, 50.0)
    assert got[None, "New Lead", "S", None] == (1, 1, 0, 0, 0, 0.0, 0.0)
    assert got["M", None, None, "C"] == (2, 0, 1, 1, 0, 50.0, 50.0)


def test_unusual_months_ignore_gaps_and_later_months(spark):
    spend = {1: 100.0, 2: 104.0, 3: 96.0, 4: 900.0, 5: 101.0, 10: 900.0, 11: 100.0}
    rows = [(f"2024-{month:02d}", "S", "A", value) for month, value in spend.items()] + [("soon", "S", "A", 1.0)]
    table = spark.createDataFrame(rows, "spend_month string, source string, campaign string, spend double")
    got = {r.spend_month: r for r in M.unusual_campaign_months(table).collect()}
    assert [month for month, r in sorted(got.items()) if r.unusual] == ["2024-04"]
    assert (got["2024-05"].months, got["2024-05"].usual, got["2024-05"].spread) == (4, 102.0, 4.0)
    assert Counter(r.usual is None for r in got.values()) == {True: 5, False: 2}
