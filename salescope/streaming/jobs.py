"""Streaming jobs: call counts, campaign spend, deal state and late-stage alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import first_non_null, last_non_null
from salescope.operators.calls import MEANINGFUL_SECONDS
from salescope.operators.marketing import K
from salescope.operators.selection import ntz_literal
from salescope.sources import curate_calls, curate_deal_rows, schemas
from salescope.streaming.epochs import (epoch_writer, latest_per_key, read_epochs,
                                        run_available)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = ("org.apache.spark.sql.execution.streaming.state."
           "RocksDBStateStoreProvider")


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state (one entry per call or deal) off the JVM heap."""
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


# --- call counts ---------------------------------------------------------------------

def call_counts(calls: DataFrame) -> DataFrame:
    """Per (call_month, manager): distinct calls, meaningful calls and talk time.

    ``dropDuplicates`` keeps one row per call_id across all batches, so a call
    re-exported in a later file is not counted twice; no watermark, so no call
    is dropped for arriving late.
    """
    unique = curate_calls(calls).dropDuplicates(["call_id"])
    meaningful = F.coalesce(F.col("duration_s") >= MEANINGFUL_SECONDS, F.lit(False))
    return (unique.filter(F.col("call_month").isNotNull() & F.col("manager").isNotNull())
            .groupBy("call_month", "manager").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if(meaningful).alias("meaningful"),
                F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("talk_seconds")))


def stream_call_counts(spark: SparkSession, source_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 1,
                       state_partitions: int | None = None) -> DataFrame:
    """Run the call-count stream over all available files; return the table.

    Each micro-batch writes only the (month, manager) groups it changed; the
    table is read as the latest value per group.
    """
    _use_rocksdb(spark)
    counts = call_counts(_source(spark, source_dir, schemas.CALLS, files_per_batch))
    run_available(spark, counts.writeStream.outputMode("update")
                  .foreachBatch(epoch_writer(table_dir)), checkpoint_dir, state_partitions)
    return latest_per_key(spark, table_dir, ["call_month", "manager"], counts.schema)


# --- campaign-month spend -------------------------------------------------------------

def campaign_spend(rows: DataFrame) -> DataFrame:
    """The campaign-month spend layer with its row count, kept as running sums."""
    curated = curate_deal_rows(rows)
    present = F.col("spend_month").isNotNull() & F.col("source").isNotNull() \
        & F.col("campaign").isNotNull()
    return (curated.filter(present).groupBy(*K).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.avg("spend").alias("spend"),
        F.count(F.lit(1)).alias("rows")))


def stream_campaign_month_spend(spark: SparkSession, source_dir: str, table_dir: str,
                                checkpoint_dir: str, files_per_batch: int = 1,
                                state_partitions: int | None = None) -> DataFrame:
    """Run the spend-layer stream; each micro-batch writes the keys it changed."""
    _use_rocksdb(spark)
    layer = campaign_spend(_source(spark, source_dir, schemas.DEAL_ROWS, files_per_batch))
    run_available(spark, layer.writeStream.outputMode("update")
                  .foreachBatch(epoch_writer(table_dir)), checkpoint_dir, state_partitions)
    return latest_per_key(spark, table_dir, list(K), layer.schema)


# --- deal state ------------------------------------------------------------------------

def deal_state(rows: DataFrame) -> DataFrame:
    """Running per-deal state under the collapse rules (export order by row_seq)."""
    curated = curate_deal_rows(rows)
    return curated.groupBy("deal_id").agg(
        last_non_null("stage").alias("stage"),
        first_non_null("manager").alias("manager"),
        first_non_null("source").alias("source"),
        F.max("amount_paid").alias("amount_paid"),
        F.count(F.lit(1)).alias("rows"),
        F.max("modified_time").alias("last_modified"))


DEAL_STATE_SCHEMA = schemas.from_spec(
    "deal_id bigint, stage string, manager string, source string, amount_paid double, "
    "rows bigint, last_modified timestamp_ntz")


def read_deal_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current deal table from the per-batch upserts."""
    state = latest_per_key(spark, table_dir, ["deal_id"], DEAL_STATE_SCHEMA)
    return state.select("deal_id", "stage", "manager", "source",
                        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
                        "rows", "last_modified")


def stream_deal_state(spark: SparkSession, source_dir: str, table_dir: str,
                      checkpoint_dir: str, files_per_batch: int = 1,
                      state_partitions: int | None = None) -> DataFrame:
    """Upsert each batch's changed deals into the deal table (update mode)."""
    _use_rocksdb(spark)
    state = deal_state(_source(spark, source_dir, schemas.DEAL_ROWS, files_per_batch))
    run_available(spark, state.writeStream.outputMode("update")
                  .foreachBatch(epoch_writer(table_dir)), checkpoint_dir, state_partitions)
    return read_deal_state(spark, table_dir)


# --- late stage-change alerts ------------------------------------------------------------

ALERT_SCHEMA = ("deal_id bigint, row_seq bigint, previous_stage string, new_stage string, "
                "quiet_days double, modified_time timestamp_ntz")
ACTIVITY_SCHEMA = "deal_id bigint, stage string, modified_time timestamp_ntz"
FOLD_EVERY = 50


def last_activity(events: DataFrame) -> DataFrame:
    """Per deal: its last known stage and its latest modification."""
    known = F.when(F.col("stage").isNotNull(), F.struct("epoch", "row_seq"))
    return events.groupBy("deal_id").agg(F.max_by("stage", known).alias("stage"),
                                         F.max("modified_time").alias("modified_time"))


def late_stage_alerts(events: DataFrame, epoch: int, quiet_days: float = 30.0) -> DataFrame:
    """Rows of ``epoch`` that change a deal's stage after ``quiet_days`` without activity.

    ``events`` also holds the activity that earlier epochs left, without a ``row_seq``.
    """
    earlier = (Window.partitionBy("deal_id").orderBy("epoch", "row_seq")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = events.select("*", F.last("stage", ignorenulls=True).over(earlier).alias("previous_stage"),
                         F.max("modified_time").over(earlier).alias("active"))
    quiet = F.timestamp_diff("MICROSECOND", "active", "modified_time") / 86_400e6
    return seen.where((F.col("epoch") == epoch) & (F.col("stage") != F.col("previous_stage"))
                      & (quiet > quiet_days)).select(
        "deal_id", "row_seq", "previous_stage", F.col("stage").alias("new_stage"),
        quiet.alias("quiet_days"), "modified_time")


def _alert_writer(table_dir: str, activity_dir: str, quiet_days: float,
                  watermark: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a batch's alerts and the activity it leaves.

    Every ``FOLD_EVERY`` epochs the activity of all deals is written anew, without
    those that the watermark has passed, and earlier epochs are not read again.
    """
    write_alerts, write_activity = epoch_writer(table_dir), epoch_writer(activity_dir)

    def write(batch: DataFrame, epoch: int) -> None:
        start = max(epoch - 1, 0) // FOLD_EVERY * FOLD_EVERY
        before = (read_epochs(batch.sparkSession, activity_dir, schemas.from_spec(ACTIVITY_SCHEMA))
                  .where((F.col("epoch") >= start) & (F.col("epoch") < epoch)))
        newest = before.agg(F.max("modified_time")).first()[0]
        rows = batch.withColumn("epoch", F.lit(epoch).cast("bigint"))
        if newest is not None:
            passed = ntz_literal(newest) - F.expr(f"INTERVAL {watermark}")
            before, rows = (part.where(F.col("modified_time") > passed) for part in (before, rows))
        events = rows.unionByName(before, allowMissingColumns=True)
        write_alerts(late_stage_alerts(events, epoch, quiet_days), epoch)
        write_activity(last_activity(rows if epoch % FOLD_EVERY else events), epoch)
    return write


def stream_late_deal_alerts(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 1,
                            quiet_days: float = 30.0, state_partitions: int | None = None,
                            watermark: str = "1095 days") -> DataFrame:
    """Run the alert stream over all available files; return the alerts so far.

    What is known of each deal (last stage, last activity) lies in a table beside
    the checkpoint, which every batch reads and adds to. The watermark on
    modified_time bounds it: a deal idle for that long before the newest row is
    forgotten, and a row that old comes too late to count. Exports hold rows that
    are months old, so the default is three years; a shorter one loses alerts.
    """
    rows = _source(spark, source_dir, schemas.DEAL_ROWS, files_per_batch).select(
        "deal_id", "row_seq", "stage", "modified_time")
    run_available(spark, rows.writeStream.foreachBatch(
        _alert_writer(table_dir, f"{checkpoint_dir}/activity", quiet_days, watermark)),
        checkpoint_dir, state_partitions)
    return read_epochs(spark, table_dir, schemas.from_spec(ALERT_SCHEMA)).drop("epoch")
