"""Boundary cases of the call, geo, parsing and ordering operators."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.functions import read_number, round_half_even
from salescope.operators import calls as C
from salescope.operators import geo as G
from salescope.operators import quality as Q
from salescope.operators.selection import filter_period
from salescope.sources import curate_calls, curate_deal_rows, curate_geo
from tests.builders import raw_calls, raw_deal_rows, raw_geo


def test_number_text(spark):
    df = spark.createDataFrame([("12.5",), ("n/a",), (None,), (" 85.00 ",), ("1 200,50",),
                                ("€40",), ("",), ("1e3",), ("-2",), ("1e999",), ("12.5.3",)],
                               "t string")
    got = [r.v for r in df.select(read_number("t").alias("v")).collect()]
    assert got == [12.5, 0, 0, 85.0, 0, 0, 0, 1000.0, -2.0, 0, 0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(6.25,), (6.35,), (0.05,), (2.5,)], "x double")
    got = [r.v for r in df.select(round_half_even("x", 1).alias("v")).collect()]
    assert got == [6.2, 6.4, 0.0, 2.5]


def test_sla_text(spark):
    rows = curate_deal_rows(raw_deal_rows(spark)).limit(0)
    raw = spark.createDataFrame([("0 days 01:30:00",), ("-1 days +23:10:00",), ("n/a",),
                                 ("2 days 00:00:00",), (None,)], "sla string")
    from salescope.functions import duration_text_hours
    got = [r.h for r in raw.select(duration_text_hours("sla").alias("h")).collect()]
    assert got[0] == pytest.approx(1.5)
    assert got[1] == pytest.approx(-50 / 60)
    assert got[2] is None and got[4] is None
    assert got[3] == pytest.approx(48)
    assert rows.count() == 0


# Made-up call log rows for the tests below.
CALLS = [
    (1, "2024-05-06 10:00:00", "A", "Outbound", 2.0, None),   # a Monday
    (2, "2024-05-07T11:00:00", "A", "Outbound", 3.0, None),
    (3, " 2024-05-08 12:00:00 ", "B", "Inbound", 4.0, 7),
    (4, "31/02/2024 10:00", "B ", "Missed", 5.0, None),
    (5, "2024-13-01 09:00:00", None, None, None, None),
]


def test_call_kpis_boundaries(spark):
    calls = curate_calls(raw_calls(spark, CALLS))
    k = C.call_kpis(calls).collect()[0]
    assert (k.total_calls, k.meaningful, k.managers) == (5, 3, 3)
    assert k.avg_duration == pytest.approx(3.5)
    assert k.meaningful_pct == pytest.approx(60)
    assert k.short_avg == pytest.approx(3.0)
    short = C.call_kpis(C.filter_call_duration(calls, "short")).collect()[0]
    assert short.total_calls == 3 and short.meaningful == 2
    empty = C.call_kpis(calls.filter("false")).collect()[0]
    assert tuple(empty) == (0, 0.0, 0, 0.0, 0.0, 0)


def test_unparsable_start_and_weekdays(spark):
    calls = curate_calls(raw_calls(spark, CALLS))
    months = {r.call_month: r.calls for r in C.calls_by_month(calls).collect()}
    assert months == {"2024-05": 3, None: 2}
    days = C.calls_by_weekday(calls).orderBy("day_index").collect()
    assert [d.call_weekday for d in days][:3] == ["Monday", "Tuesday", "Wednesday"]
    assert [d.calls for d in days] == [1, 1, 1, None, None, None, None]
    hours = {r.call_hour: r.calls for r in C.calls_by_hour(calls).collect()}
    assert hours == {10: 1, 11: 1, 12: 1}


def test_call_duplicates_null_equal(spark):
    rows = [(1, None, "A", None, 3.0, None), (1, None, "A", None, 3.0, None),
            (2, "x", "A", None, 3.0, None), (2, "x", "A", None, 4.0, None),
            (3, "y", "A", None, 3.0, None)]
    got = {r.call_id: (r.copies, r.identical)
           for r in Q.call_duplicates(raw_calls(spark, rows)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


# Made-up city aggregates.
def geo_rows(n_cities, rows_per_city=1, null_city_rows=0):
    rows = []
    for i in range(n_cities):
        for j in range(rows_per_city):
            rows.append((f"City{i:03d}", "DE", 50.0, 10.0, "2024-01", "B1", None,
                         (i % 7) + 1, 0, None))
    rows += [(None, "ZZ", 40.0, 5.0, "2024-01", None, None, 100, 1, 500.0)] * null_city_rows
    return rows


def test_cap_on_both_sides_of_k(spark):
    k = 5
    small = curate_geo(raw_geo(spark, geo_rows(4, 1, 1)))          # 5 rows: no cap
    assert G.cap_top_cities(small, k).count() == 5
    big = curate_geo(raw_geo(spark, geo_rows(8, 2, 1)))            # 17 rows: cap fires
    kept = G.cap_top_cities(big, k)
    cities = {r.city for r in kept.collect()}
    assert None not in cities and len(cities) == k
    assert kept.count() == 2 * k
    totals = {f"City{i:03d}": 2 * ((i % 7) + 1) for i in range(8)}
    best = sorted(totals, key=lambda c: (-totals[c], c))[:k]
    assert cities == set(best)


def test_country_names_and_zero_rates(spark):
    geo = curate_geo(raw_geo(spark, [
        ("X", "ZZ", 1.0, 1.0, "2024-01", None, None, 0, 0, None),
        ("Y", None, 1.0, 1.0, "2024-01", None, None, 2, 1, 100.0),
        ("Z", "de", 1.0, 1.0, "2024-01", None, None, 2, 1, 100.0),
        ("W", "AE", 1.0, 1.0, "2024-01", None, None, 4, 1, 100.0)]))
    got = {r.city: (r.country, r.success_rate) for r in geo.collect()}
    assert got == {"X": ("Other countries", 0.0), "Y": ("Other countries", 50.0),
                   "Z": ("Other countries", 50.0), "W": ("UAE", 25.0)}


def naive_transitions(rows):
    w = Window.partitionBy("deal_id").orderBy("row_seq")
    s = rows.filter(F.col("stage").isNotNull()).withColumn("prev", F.lag("stage").over(w))
    return (s.filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("stage")))
            .groupBy(F.col("prev").alias("from_stage"), F.col("stage").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("deal_id").alias("deals")))


def test_point_label(spark):
    geo = curate_geo(raw_geo(spark, [
        ("Bonn", "DE", 50.7, 7.1, "2024-03", "B1", None, 12345678, 2, 1234.4)]))
    row = geo.select(G.point_label().alias("l"), G.point_label("2024-03").alias("m")).first()
    assert row.l == ("City: Bonn | Country: Germany | Period: All months | Deals: 12345678 | "
                     "Successes: 2 | Conversion: 0.0% | Revenue: €2,469 | Level: B1 | "
                     "Source: Not specified")
    assert "Period: 2024-03" in row.m


def test_distributed_positions_match_a_window(spark):
    from salescope.operators.ranking import positions
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 50) if rng.random() > 0.1 else None, i)
            for i in range(500)]
    df = spark.createDataFrame(rows, "g string, m int, k int")
    order = [F.col("m").desc_nulls_last(), F.col("k").asc()]
    got = positions(df, [F.col("m").isNull(), -F.col("m"), F.col("k")], groups=["g"]).collect()
    want = df.select(F.row_number().over(Window.partitionBy("g").orderBy(*order))
                     .alias("position"), "g", "m", "k").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_ranking_keeps_every_row_of_a_large_table(spark):
    from salescope.operators.ranking import rank_by
    managers = spark.range(200_000).select(
        F.concat(F.lit("manager "), F.col("id")).alias("manager"), (F.col("id") % 997).alias("share"))
    ranked = rank_by(managers, "share", "manager")
    got = ranked.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"),
                     F.countDistinct("manager")).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000, 200_000)


@pytest.mark.parametrize("column", ["created_time", "month"])
def test_rows_without_a_month_leave_with_the_end_bound(spark, column):
    rows = spark.createDataFrame([(1, datetime(2023, 12, 31)), (2, datetime(2024, 1, 1)), (3, None)],
                                 "id int, created_time timestamp_ntz")
    rows = rows.withColumn("month", F.date_format("created_time", "yyyy-MM"))
    by = {"ts_col": column} if column == "created_time" else {"month_col": column}
    ids = lambda **bounds: {r.id for r in filter_period(rows, **bounds, **by).collect()}
    assert ids() == {1, 2, 3}
    assert ids(start="2024-01") == {2, 3}
    assert ids(end="2023-12") == {1}
    assert ids(start="2024-01", end="2024-01") == {2}
