"""Call attempts and cohort payback against plain Python versions."""

import math
from collections import Counter, defaultdict

import pytest

from salescope.operators import marketing as M
from salescope.plans import activity, marketing
from salescope.plans.deals import deals_of
from salescope.sources import load_calls, load_deal_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_call_attempts(spark, name):
    won = {r.deal_id: r.is_won for r in deals_of(spark, data_dir(name)).collect()}
    calls = {r.call_id: r for r in load_calls(spark, data_dir(name)).collect()
             if r.call_type == "Outbound" and r.call_start and r.deal_id in won}
    by_deal = defaultdict(list)
    for call in calls.values():
        by_deal[call.deal_id].append((call.call_start, call.call_id, (call.duration_s or 0) >= 3))
    tried, reached, bought = Counter(), Counter(), Counter()
    for deal, own in by_deal.items():
        for number, (_, _, answered) in enumerate(sorted(own), 1):
            tried[number] += 1
            if answered:
                reached[number] += 1
                bought[number] += won[deal]
                break
    got = activity.call_attempts_to_reach(spark, data_dir(name)).collect()
    assert {r.attempt: (r.tried, r.reached, r.won) for r in got} == {
        k: (n, reached[k], bought[k]) for k, n in tried.items()}
    for r in got:
        assert r.reach_pct == pytest.approx(100 * r.reached / r.tried)
        assert r.win_pct == (pytest.approx(100 * r.won / r.reached) if r.reached else None)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cohort_payback(spark, name):
    number = lambda month: int(month[:4]) * 12 + int(month[5:7])
    spend, leads, sales = Counter(), Counter(), []
    for r in M.campaign_month_spend(load_deal_rows(spark, data_dir(name))).collect():
        spend[r.spend_month] += r.spend
    for r in deals_of(spark, data_dir(name)).where("created_month IS NOT NULL").collect():
        leads[r.created_month] += 1
        if r.stage == "Payment Done" and r.amount_paid > 9 and r.is_trial is False and r.is_demo_payment is False:
            closed = r.closing_date.strftime("%Y-%m") if r.closing_date else r.created_month
            sales.append((r.created_month, max(number(closed), number(r.created_month)), r.amount_paid))
    last = max((month for _, month, _ in sales), default=0)
    got = {(r.created_month, r.age_months): r for r in marketing.cohort_payback(spark, data_dir(name)).collect()}
    assert set(got) == {(month, age) for month in leads for age in range(max(1, last - number(month) + 1))}
    for (month, age), r in got.items():
        own = [paid for created, at, paid in sales if created == month and at <= number(month) + age]
        assert (r.leads, r.sales) == (leads[month], len(own))
        assert math.isclose(r.revenue, sum(own), abs_tol=1e-6)
        assert math.isclose(r.spend, spend[month], abs_tol=1e-6)
        assert r.paid_back == (r.revenue >= r.spend)
