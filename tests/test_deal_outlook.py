"""Expected wins and open-deal revenue against plain loops; files of partitioned tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.plans import deals as PD
from salescope.sources import load_deal_rows
from salescope.sources.tables import write_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_wins(spark, folder):
    deals = PD.deals_of(spark, data_dir(folder)).collect()
    peers = defaultdict(list)
    for d in deals:
        peers[d.source, d.product].append(d.is_won)
    want = defaultdict(lambda: [0, 0, 0.0])
    for d in deals:
        if d.manager is not None:
            own = peers[d.source, d.product]
            want[d.manager] = [x + y for x, y in zip(want[d.manager], (1, d.is_won, sum(own) / len(own)))]
    got = PD.manager_expected_wins(spark, data_dir(folder)).collect()
    assert {r.manager: [r.deals, r.wins, pytest.approx(r.expected_wins)] for r in got} == want
    assert all(r.ratio is None if r.expected_wins == 0 else r.ratio == pytest.approx(r.wins / r.expected_wins)
               for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_deal_forecast(spark, folder):
    deals = PD.deals_of(spark, data_dir(folder)).collect()
    won = {d.deal_id: d.is_won for d in deals if d.stage in ("Payment Done", "Lost")}
    passed = defaultdict(set)
    for r in load_deal_rows(spark, data_dir(folder)).select("deal_id", "stage").collect():
        if r.stage is not None and r.deal_id in won:
            passed[r.stage].add(r.deal_id)
    usual = sum(won.values()) / len(won)
    chance = {stage: sum(won[d] for d in ids) / len(ids) for stage, ids in passed.items()}
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for d in deals:
        if d.deal_id not in won:
            expected = d.offer_total * chance.get(d.stage, usual)
            want[d.manager] = [x + y for x, y in zip(want[d.manager], (1, d.offer_total, expected))]
    got = PD.open_deal_forecast(spark, data_dir(folder)).collect()
    assert {r.manager: [r.open_deals, pytest.approx(r.open_value), pytest.approx(r.expected_revenue)]
            for r in got} == want


def test_partitioned_tables_have_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).withColumn("month", F.col("id") % 5)
    write_table(rows, str(tmp_path / "table"), partition_by=["month"])
    files = [name for _, _, names in os.walk(tmp_path) for name in names if name.endswith(".parquet")]
    assert len(files) == 5
    assert spark.read.parquet(str(tmp_path / "table")).count() == 4000
