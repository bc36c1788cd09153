"""Laws that must hold on any export, checked on the larger test set."""

import pytest
from pyspark.sql import functions as F

from salescope.operators import calls as C
from salescope.operators import deals as D
from salescope.plans.marketing import MarketingFrames
from salescope.sources import load_calls, load_deal_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    return load_deal_rows(spark, data_dir("sf0.01"))


def test_one_row_per_deal(rows):
    deals = D.collapse_deals(rows)
    assert deals.count() == rows.select("deal_id").distinct().count()
    assert deals.groupBy("deal_id").count().filter("count > 1").count() == 0


def test_collapse_survives_repartitioning(rows):
    base = D.collapse_deals(rows)
    shuffled = D.collapse_deals(rows.repartition(13, F.rand(seed=5)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_deal_classes_add_up(rows):
    k = D.deal_kpis(D.collapse_deals(rows)).first()
    assert k.active + k.lost + k.real_paid + k.formal_paid == k.total_leads
    assert k.active_pct + k.lost_pct + k.real_paid_pct + k.formal_paid_pct == \
        pytest.approx(100.0)


def test_spend_laws(rows):
    f = MarketingFrames(rows)
    e = f.effective.first()
    assert 0 <= e.effective_spend <= e.total_spend
    allocated = f.allocation.agg(F.sum("marketing_spend")).first()[0]
    assert allocated == pytest.approx(e.effective_spend)
    share = f.units.first()
    assert share.buyers == share.transactions


def test_seven_weekdays(spark):
    calls = load_calls(spark, data_dir("sf0.01"))
    days = C.calls_by_weekday(calls).collect()
    assert [d.day_index for d in sorted(days, key=lambda d: d.day_index)] == list(range(1, 8))
    total = sum(d.calls or 0 for d in days)
    assert total == calls.filter("call_start is not null").count()


def test_type_shares_sum_to_100(spark):
    mix = C.call_type_mix(load_calls(spark, data_dir("sf0.01")))
    assert mix.agg(F.sum("pct")).first()[0] == pytest.approx(100.0)
