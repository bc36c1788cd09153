"""The eleven-row worked example: every figure worked out by hand."""

import pytest

from salescope.operators import deals as D
from salescope.operators import marketing as M
from salescope.sources import curate_deal_rows
from tests.builders import WORKED_EXAMPLE, raw_deal_rows


@pytest.fixture(scope="module")
def rows(spark):
    return curate_deal_rows(raw_deal_rows(spark)).cache()


@pytest.fixture(scope="module")
def deals(rows):
    return D.collapse_deals(rows).cache()


def one(df):
    return df.collect()[0].asDict()


def test_deal_kpis(deals):
    k = one(D.deal_kpis(deals))
    assert (k["total_leads"], k["active"], k["lost"], k["real_paid"], k["formal_paid"]) == \
        (8, 2, 1, 4, 1)
    assert k["avg_payment"] == pytest.approx(1175)
    assert k["total_revenue"] == pytest.approx(4700)
    assert k["active"] + k["lost"] + k["real_paid"] + k["formal_paid"] == k["total_leads"]


def test_months_and_sources(deals):
    assert {r.created_month: r.deals for r in D.deals_by_month(deals).collect()} == \
        {"2024-01": 3, "2024-02": 3}
    assert {r.source: r.deals for r in D.top_sources(deals).collect()} == \
        {"S1": 2, "S2": 2, "S3": 2}
    assert [r.rank for r in D.top_sources(deals).orderBy("rank").collect()] == [1, 2, 3]


def test_funnel(deals):
    f = D.funnel(deals).orderBy("step").collect()
    assert [r["count"] for r in f] == [8, 2, 1, 7]
    assert [r.percent_total for r in f] == [100.0, 25.0, 12.5, 87.5]
    assert [r.percent_step for r in f] == [100.0, 25.0, 50.0, 700.0]


def test_manager_rows(rows):
    m = {r.manager: r for r in D.manager_deal_performance(rows).collect()}
    assert (m["M1"].total_deals, m["M1"].real_wins, m["M1"].lost) == (5, 2, 0)
    assert m["M1"].avg_sla_hours == pytest.approx(2)
    assert m["M1"].avg_amount == pytest.approx(641.8)
    assert m["M1"].win_rate == 40.0
    assert (m["M2"].total_deals, m["M2"].real_wins, m["M2"].lost) == (5, 3, 1)
    assert m["M2"].avg_sla_hours == pytest.approx(4)
    assert m["M2"].avg_amount == pytest.approx(1310)
    assert m["M2"].win_rate == 60.0


def test_spend_and_paid_layers(rows):
    spend = {(r.spend_month, r.source, r.campaign): r.spend
             for r in M.campaign_month_spend(rows).collect()}
    assert spend == pytest.approx({("2024-01", "S1", "A"): 200, ("2024-01", "S2", "B"): 500,
                                   ("2024-02", "S1", "A"): 60, ("2024-02", "S2", "B"): 100})
    paid = {r.deal_id: r.paid for r in M.paid_deals(rows).collect()}
    assert paid == {1: 1000, 2: 6000, 4: 9, 5: 200, 7: 500}
    once = {r.deal_id: r.paid for r in M.paid_deals(rows, amount_agg="max").collect()}
    assert once == {1: 1000, 2: 3000, 4: 9, 5: 200, 7: 500}
    eff = one(M.effective_spend(M.campaign_month_spend(rows), M.paid_deals(rows)))
    assert eff["effective_spend"] == pytest.approx(300)
    assert eff["total_spend"] == pytest.approx(860)


def test_unit_economics(rows, deals):
    eff = M.effective_spend(M.campaign_month_spend(rows), M.paid_deals(rows))
    u = one(M.unit_economics(deals, eff, "effective_spend"))
    expected = {"ua": 8, "buyers": 3, "transactions": 3, "revenue": 4509, "ac": 300,
                "aov": 1503, "total_cogs": 315.63, "cogs_per_tx": 105.21, "cpa": 100,
                "apc": 1, "c1": 37.5, "cltv": 1397.79, "ltc": 37.5, "cm": 3893.37,
                "roi": 1403, "gm_pct": 93.0}
    for key, value in expected.items():
        assert u[key] == pytest.approx(value, abs=0.01), key
    fixed = one(M.unit_economics(deals, eff, "total_spend", dynamic_cogs=False))
    assert fixed["ac"] == pytest.approx(860)
    assert fixed["total_cogs"] == pytest.approx(1502.70)
    assert fixed["cm"] == pytest.approx(2146.30)
    b = {r.item: r.value for r in M.per_customer_breakdown(
        M.unit_economics(deals, eff, "effective_spend")).collect()}
    assert b == pytest.approx({"Revenue": 1503, "COGS": -105.21, "Acquisition": -100,
                               "CM": 1297.79}, abs=0.01)


def product_frames(rows, deals):
    eff = M.effective_spend(M.campaign_month_spend(rows), M.paid_deals(rows))
    sales = M.product_sales(deals)
    pcs = M.product_campaign_spend(M.product_campaign_revenue(deals),
                                   M.campaign_first_spend(rows))
    alloc = M.allocate_spend(sales, pcs, eff)
    return eff, sales, pcs, alloc, M.product_economics(sales, alloc)


def test_product_economics(rows, deals):
    eff, sales, pcs, alloc, econ = product_frames(rows, deals)
    assert {(r.source, r.campaign): r.spend for r in M.campaign_first_spend(rows).collect()} \
        == {("S1", "A"): 100, ("S2", "B"): 500}
    assert {r.product: r.product_spend for r in pcs.collect()} == {"Web": 100, "UX": 100}
    assert {r.product: r.marketing_spend for r in alloc.collect()} == \
        pytest.approx({"Web": 150, "UX": 150})
    e = {r.product: r for r in econ.collect()}
    ux, web = e["UX"], e["Web"]
    assert (ux.customers, ux.revenue, ux.cpa, ux.ltv, ux.ltv_cac) == \
        pytest.approx((1, 3000, 150, 3600, 24))
    assert (ux.cogs_rate, ux.contribution, ux.roi, ux.efficiency) == \
        (0.15, pytest.approx(2400), pytest.approx(1600), "High")
    assert (web.customers, web.revenue, web.cpa, web.ltv, web.ltv_cac) == \
        pytest.approx((2, 1500, 75, 900, 12))
    assert (web.cogs_rate, web.contribution, web.roi, web.efficiency) == \
        (0.35, pytest.approx(825), pytest.approx(550), "High")
    assert [r.product for r in econ.orderBy("position").collect()] == ["UX", "Web"]


def test_shares_and_sizes(rows, deals):
    eff, sales, pcs, alloc, econ = product_frames(rows, deals)
    units = M.unit_economics(deals, eff, "effective_spend")
    share = {r.product: r for r in M.budget_revenue_share(econ, eff, units).collect()}
    assert share["UX"].budget_pct == pytest.approx(50)
    assert share["UX"].revenue_pct == pytest.approx(66.53, abs=0.01)
    assert share["Web"].revenue_pct == pytest.approx(33.27, abs=0.01)
    size = {r.product: r.size for r in M.minmax_scale(econ, "ltv_cac").collect()}
    assert size == pytest.approx({"UX": 90, "Web": 30})


def test_zero_weights_fall_back_to_revenue(spark):
    changed = [r if r[0] != 1 else r[:-1] + ("0",) for r in WORKED_EXAMPLE]
    rows = curate_deal_rows(raw_deal_rows(spark, changed))
    deals = D.collapse_deals(rows)
    eff, sales, pcs, alloc, econ = product_frames(rows, deals)
    assert eff.collect()[0].effective_spend == pytest.approx(280)
    got = {r.product: r.marketing_spend for r in alloc.collect()}
    assert got == pytest.approx({"UX": 186.67, "Web": 93.33}, abs=0.01)
    assert sum(got.values()) == pytest.approx(280)


def test_no_paid_deal(spark):
    unpaid = [r for r in WORKED_EXAMPLE if r[5] != "Payment Done"]
    rows = curate_deal_rows(raw_deal_rows(spark, unpaid))
    deals = D.collapse_deals(rows)
    eff, sales, pcs, alloc, econ = product_frames(rows, deals)
    assert eff.collect()[0].effective_spend == 0
    assert econ.count() == 0 and alloc.count() == 0
    units = M.unit_economics(deals, eff, "effective_spend")
    assert all(r.value == 0 for r in M.per_customer_breakdown(units).collect())
