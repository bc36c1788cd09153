"""Streams and batch merges: resuming neither loses nor double-counts rows."""

import os
import tempfile

from pyspark.sql import functions as F

from salescope.operators import deals as D
from salescope.sources import curate_deal_rows
from salescope.streaming import jobs
from salescope.streaming.deal_table import (compact, merge_batch, merged_batches, read_deal_table,
                                           upsert_in_batches)
from salescope.streaming.epochs import compact_epochs
from tests.builders import WORKED_EXAMPLE, raw_calls, raw_deal_rows

# Made-up call log split into three exports; call 3 is re-exported in the
# third file and call 2 arrives with an unreadable start time.
EXPORTS = [
    [(1, "2024-05-06 10:00:00", "A", "Outbound", 10.0, None),
     (2, "not set", "A", "Outbound", 4.0, None)],
    [(3, "2024-05-07 10:00:00", "A", "Inbound", 2.0, None),
     (4, "2024-06-01T09:00:00", "B", "Outbound", 30.0, 5)],
    [(3, "2024-05-07 10:00:00", "A", "Inbound", 2.0, None),
     (5, "2024-06-02 09:00:00", "B", None, None, None)],
]

from tests.conftest import data_dir


def fresh():
    return tempfile.mkdtemp(prefix="salescope-stream-")


def test_call_counts_resume_without_double_counting(spark):
    run = fresh()
    source, table, cp = (os.path.join(run, p) for p in ("source", "table", "checkpoint"))
    for i, rows in enumerate(EXPORTS[:2]):
        raw_calls(spark, rows).coalesce(1).write.parquet(f"{source}/batch={i}")
    jobs.stream_call_counts(spark, source, table, cp)
    # The stream stops; a new export arrives; the same checkpoint resumes.
    raw_calls(spark, EXPORTS[2]).coalesce(1).write.parquet(f"{source}/batch=2")
    got = {(r.call_month, r.manager): (r.calls, r.meaningful, r.talk_seconds)
           for r in jobs.stream_call_counts(spark, source, table, cp).collect()}
    assert got == {("2024-05", "A"): (2, 1, 12.0), ("2024-06", "B"): (2, 1, 30.0)}


def test_deal_state_across_batches_equals_collapse(spark):
    run = fresh()
    source, table, cp = (os.path.join(run, p) for p in ("source", "table", "checkpoint"))
    raw = raw_deal_rows(spark)
    for i, (lo, hi) in enumerate([(1, 4), (5, 8), (9, 11)]):
        raw.filter(F.col("row_seq").between(lo, hi)).coalesce(1) \
            .write.parquet(f"{source}/batch={i}")
        state = jobs.stream_deal_state(spark, source, table, cp)
    want = D.collapse_deals(curate_deal_rows(raw))
    got = {r.deal_id: r for r in state.collect()}
    assert len(got) == want.count()
    for w in want.collect():
        g = got[w.deal_id]
        assert (g.stage, g.manager, g.source, g.amount_paid) == \
            (w.stage, w.manager, w.source, w.amount_paid)
    assert sum(g.rows for g in got.values()) == raw.count()


def test_a_stream_goes_on_after_its_table_was_compacted(spark):
    run = fresh()
    source, cp = os.path.join(run, "source"), os.path.join(run, "checkpoint")
    raw = raw_deal_rows(spark)
    for i, (lo, hi) in enumerate([(1, 4), (5, 8), (9, 11)]):
        table = os.path.join(run, f"table-{i}")
        if i:
            compact_epochs(spark, os.path.join(run, f"table-{i - 1}"), table, ["deal_id"], jobs.DEAL_STATE_SCHEMA)
            assert os.listdir(table).count("epoch=-1") == 1
            assert jobs.read_deal_state(spark, table).exceptAll(state).count() == 0
        raw.filter(F.col("row_seq").between(lo, hi)).coalesce(1).write.parquet(f"{source}/batch={i}")
        state = jobs.stream_deal_state(spark, source, table, cp)
    got = {r.deal_id: (r.stage, r.amount_paid) for r in state.collect()}
    want = {r.deal_id: (r.stage, r.amount_paid) for r in D.collapse_deals(curate_deal_rows(raw)).collect()}
    assert got == want
    assert sum(r.rows for r in state.collect()) == raw.count()


def test_late_alerts_across_batches(spark, monkeypatch):
    """Made-up deals: 1 is quiet for two months, 2 for two years, 3 stays active; 4 arrives too late."""
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    days = [[(1, "New Lead", "2024-01-01"), (2, "New Lead", "2022-03-01"), (3, "New Lead", "2024-01-01")],
            [(1, None, "2024-01-05"), (3, "Qualified", "2024-01-20")],
            [(3, "Lost", "2024-02-10"), (4, "New Lead", "2021-01-01")],
            [(1, "Lost", "2024-03-05"), (2, "Lost", "2024-03-05"), (4, "Lost", "2024-03-05"), (1, "Qualified", "2024-03-06")]]
    run, seq = fresh(), 0
    source, table, cp = (os.path.join(run, p) for p in ("source", "table", "checkpoint"))
    for i, rows in enumerate(days):
        raw = spark.createDataFrame([(deal, seq + k, stage, day) for k, (deal, stage, day) in enumerate(rows)],
                                    "deal_id long, row_seq long, stage string, day string")
        seq += len(rows)
        (raw.select("deal_id", "row_seq", "stage", F.col("day").cast("timestamp_ntz").alias("modified_time"))
         .coalesce(1).write.parquet(f"{source}/batch={i}"))
        alerts = jobs.stream_late_deal_alerts(spark, source, table, cp, watermark="365 days")
    assert [tuple(r)[:5] for r in alerts.collect()] == [(1, 7, "New Lead", "Lost", 60.0)]


def test_late_alerts_call_no_python_for_each_deal(spark):
    events = spark.createDataFrame([], "deal_id long, row_seq long, stage string, modified_time timestamp_ntz, epoch long")
    for result in (jobs.late_stage_alerts(events, 0), jobs.last_activity(events)):
        plan = result._jdf.queryExecution().toString()
        assert "Pandas" not in plan and "Python" not in plan


def test_merge_is_idempotent_and_order_free(spark):
    table = fresh()
    rows = curate_deal_rows(raw_deal_rows(spark))
    late_first = [rows.filter("row_seq >= 6"), rows.filter("row_seq < 6")]
    for _ in range(2):
        merge_batch(spark, table, late_first[0], "b1")
    merge_batch(spark, table, late_first[1], "b2")
    got = read_deal_table(spark, table)
    want = D.collapse_deals(rows).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_writes_only_its_own_batch_until_compacted(spark):
    table = fresh()
    rows = curate_deal_rows(raw_deal_rows(spark))
    first = table
    files = lambda: {os.path.join(where, name) for where, _, names in os.walk(first) for name in names if "batch=" in where}
    merge_batch(spark, table, rows.filter("row_seq % 2 = 0"), "2024")
    before = files()
    merge_batch(spark, table, rows.filter("row_seq % 2 = 1"), "007")
    assert before < files()
    want = D.collapse_deals(rows)
    for _ in range(2):
        assert merged_batches(spark, table) == {"2024", "007"}
        got = read_deal_table(spark, table)
        assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()
        compact(spark, table, f"{table}-compact")
        table += "-compact"
    merge_batch(spark, table, rows.filter("row_seq % 2 = 1"), "007")
    assert read_deal_table(spark, table).exceptAll(want.select(*got.columns)).count() == 0
    assert spark.read.parquet(table).where("batch = '2024' AND deal_id IS NOT NULL").count() == 0
    assert files() > before


def test_upsert_resumes_after_partial_run(spark):
    table = fresh()
    modified = [f"2024-0{1 + i % 3}-10" for i in range(len(WORKED_EXAMPLE))]
    from datetime import datetime
    raw = raw_deal_rows(spark, modified=[datetime.fromisoformat(m) for m in modified])
    first = raw.filter(F.month("modified_time") == 1)
    upsert_in_batches(spark, table, first)    # a run that stopped early
    got = upsert_in_batches(spark, table, raw)  # the resumed run
    want = D.collapse_deals(curate_deal_rows(raw)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_month_that_grew_is_merged_again(spark, tmp_path):
    from pyspark.sql import functions as F
    from salescope.operators.deals import collapse_deals
    from salescope.sources import curate_deal_rows, read_deal_rows
    from salescope.streaming.deal_table import upsert_in_batches
    rows = read_deal_rows(spark, data_dir("sf0.001"))
    table = f"file://{tmp_path}/deals"
    upsert_in_batches(spark, table, rows.where(F.col("modified_time") < "2024-05-15"))
    got = upsert_in_batches(spark, table, rows)
    want = collapse_deals(curate_deal_rows(rows))
    assert got.count() == want.count()
    same = ["deal_id", "stage", "manager", "amount_paid"]
    assert got.select(*same).exceptAll(want.select(*same)).count() == 0
