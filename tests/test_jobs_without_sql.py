"""Jobs whose results have no exact SQL statement: checked against brute-force
versions, exact counts within the stated error, or held-out accuracy."""

import math

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salescope.operators import forecast as FC
from salescope.operators import sketches as K
from salescope.plans import deals as PD
from salescope.plans import models
from salescope.sources import curate_calls, load_calls, load_deal_rows
from tests.builders import raw_calls
from tests.conftest import data_dir


def test_distinct_sketches_within_five_percent(spark):
    rows = load_deal_rows(spark, data_dir("sf0.01"))
    approx = {r.campaign: r for r in K.approx_campaign_reach(rows).collect()}
    exact = (rows.filter(F.col("campaign").isNotNull()).groupBy("campaign")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("contact").alias("contacts"),
                  F.count_distinct("deal_id").alias("deals")).collect())
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[e.campaign]
        assert a.rows == e.rows
        assert abs(a.contacts - e.contacts) <= 0.05 * e.contacts
        assert abs(a.deals - e.deals) <= 0.05 * e.deals
    months = K.approx_distinct_contacts_by_month(rows).collect()
    exact_m = {r.created_month: r.c for r in rows.filter("created_month is not null")
               .groupBy("created_month").agg(F.count_distinct("contact").alias("c")).collect()}
    assert {r.created_month for r in months} == set(exact_m)
    for r in months:
        assert abs(r.contacts - exact_m[r.created_month]) <= 0.05 * exact_m[r.created_month]


def test_quantiles_within_rank_tolerance(spark):
    calls = load_calls(spark, data_dir("sf0.01"))
    got = {r.manager: r for r in K.approx_call_duration_quantiles(calls).collect()}
    pdf = calls.filter("manager is not null and duration_s is not null") \
        .select("manager", "duration_s").toPandas()
    for manager, g in pdf.groupby("manager"):
        values = sorted(g.duration_s)
        n = len(values)
        r = got[manager]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_forecast_beats_the_plain_mean_on_held_out_weeks(spark):
    calls = load_calls(spark, data_dir("sf0.01")).where("call_start IS NOT NULL AND manager IS NOT NULL")
    last = calls.agg(F.to_date(F.max("call_start"))).first()[0]
    cut = pd.Timestamp(last) - pd.Timedelta(days=28)
    got = FC.call_volume_forecast(calls.where(F.to_date("call_start") <= F.lit(cut.date()))).toPandas()
    log = calls.select("call_id", "manager", "call_start").toPandas().drop_duplicates("call_id")
    log["day"] = log.call_start.dt.normalize()
    past, future = log[log.day <= cut], log[log.day > cut]
    assert set(got.manager) == set(past.manager)
    assert len(got) == 28 * past.manager.nunique()
    mean = past.groupby("manager").size() / ((cut - past.day.min()).days + 1)
    real = future.groupby(["manager", "day"]).size().to_dict()
    real = [real.get((r.manager, pd.Timestamp(r.forecast_date)), 0) for r in got.itertuples()]
    assert ((got.forecast_calls - real) ** 2).mean() < ((got.manager.map(mean) - real) ** 2).mean()


def test_forecast_of_a_steady_log(spark):
    """Two calls every Monday, one exported twice; another manager's only call is long ago."""
    rows = [(10 * week + k, f"2024-{month:02d}-{day:02d} 09:00:00", "Ann", "Outbound", 60.0, None)
            for week, (month, day) in enumerate([(1, 1), (1, 8), (1, 15), (1, 22), (1, 29)]) for k in (0, 1, 1)]
    rows += [(99, "2024-01-02 10:00:00", "Bea", "Outbound", 60.0, None)]
    got = FC.call_volume_forecast(curate_calls(raw_calls(spark, rows)), horizon_days=7).collect()
    by_day = {(r.manager, r.weekday): r.forecast_calls for r in got}
    assert len(got) == 14
    assert by_day["Ann", "Monday"] == pytest.approx(2.0)
    assert by_day["Ann", "Friday"] == 0
    assert 0 < by_day["Bea", "Tuesday"] < 0.2


def test_lead_scoring_held_out_auc(spark):
    d = data_dir("sf0.01")
    scores = models.lead_win_scoring(spark, d)
    deals = PD.deals_of(spark, d)
    assert scores.agg(F.min("score"), F.max("score")).collect()[0][0] >= 0
    assert scores.count() == deals.filter("created_time >= '2024-07-01'").count()
    closed = deals.filter(F.col("stage").isin("Payment Done", "Lost")) \
        .select("deal_id", F.col("is_won").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label") \
        .evaluate(scores.join(closed, "deal_id"))
    assert auc >= 0.60


def test_sketches_count_empty_text(spark):
    rows = spark.createDataFrame([("2024-01", ""), ("2024-01", "a"), ("2024-01", None)],
                                 "created_month string, contact string")
    assert K.approx_distinct_contacts_by_month(rows).first().contacts == 2


def test_forecast_counts_a_quiet_end_but_no_future_dates(spark):
    # Twenty calls a day for four weeks, then a single one, and one dated far ahead.
    days = [f"2024-01-{1 + k:02d}" for k in range(28) for _ in range(20)] + ["2024-01-29", "2999-01-01"]
    rows = [(k, f"{day} 10:00:00", "A", "Outbound", 5.0, None) for k, day in enumerate(days)]
    got = FC.call_volume_forecast(curate_calls(raw_calls(spark, rows)), horizon_days=7).collect()
    assert [str(r.forecast_date) for r in sorted(got)] == [f"2024-{day}" for day in ("01-30", "01-31", "02-01", "02-02", "02-03", "02-04", "02-05")]
    assert {r.weekday: r.forecast_calls < 18 for r in got}["Monday"]
