"""Keep the deal table current by merging export batches into it.

The table is plain Parquet with one partition per merged batch, which holds
the batch's partial state of each of its deals. Next to each value stands the
``row_seq`` that chose it, so states merge exactly (smaller sequence wins a
"first" value, larger wins a "last" one; amounts and flags take the maximum):
grouping all partitions by deal gives the same table as collapsing all rows at
once, in whatever order batches and late rows arrive, and merging a batch twice
changes nothing. A merge only adds files to its own partition, and the
partitions are the record of what was merged. ``compact`` folds them into a new
table with a single state per deal now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.deals import LOST, PAYMENT_DONE, is_real_sale
from salescope.session import path_exists
from salescope.sources import curate_deal_rows
from salescope.sources.schemas import DEAL_ROWS

FIRST_COLUMNS = ["manager", "contact", "source", "campaign", "product"]
MAX_COLUMNS = ["amount_paid", "is_trial", "is_demo_payment"]
TABLE_COLUMNS = ["deal_id", "stage", "manager", "contact", "source", "campaign", "product",
                 "amount_paid", "is_trial", "is_demo_payment", "created_time", "is_won",
                 "is_active"]
COMPACTED = "compacted"


def partial_state(rows: DataFrame, *keys: str) -> DataFrame:
    """Mergeable per-deal state of some curated export rows, per value of ``keys``."""
    seq = F.col("row_seq")
    aggs = [F.max_by("stage", F.when(F.col("stage").isNotNull(), seq)).alias("stage"),
            F.max(F.when(F.col("stage").isNotNull(), seq)).alias("stage_seq")]
    for c in FIRST_COLUMNS:
        aggs += [F.min_by(c, F.when(F.col(c).isNotNull(), seq)).alias(c),
                 F.min(F.when(F.col(c).isNotNull(), seq)).alias(f"{c}_seq")]
    aggs += [F.max(c).alias(c) for c in MAX_COLUMNS]
    aggs.append(F.min("created_time").alias("created_time"))
    return rows.groupBy("deal_id", *keys).agg(*aggs)


def merge_states(states: DataFrame) -> DataFrame:
    """Combine several partial states per deal into one."""
    aggs = [F.max_by("stage", "stage_seq").alias("stage"),
            F.max("stage_seq").alias("stage_seq")]
    for c in FIRST_COLUMNS:
        aggs += [F.min_by(c, f"{c}_seq").alias(c), F.min(f"{c}_seq").alias(f"{c}_seq")]
    aggs += [F.max(c).alias(c) for c in MAX_COLUMNS]
    aggs.append(F.min("created_time").alias("created_time"))
    return states.groupBy("deal_id").agg(*aggs)


def _states(spark: SparkSession, table_dir: str) -> DataFrame:
    empty = partial_state(curate_deal_rows(spark.createDataFrame([], DEAL_ROWS)))
    return spark.read.schema(empty.schema.add("batch", "string")).parquet(table_dir)


def _add(states: DataFrame, table_dir: str) -> None:
    (states.repartition("batch", "deal_id").sortWithinPartitions("batch", "deal_id")
     .write.mode("append").partitionBy("batch").parquet(table_dir))


def merged_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """The batches merged so far."""
    if not path_exists(spark, table_dir):
        return set()
    return {r.batch for r in _states(spark, table_dir).select("batch").distinct().collect()} - {COMPACTED}


def merge_batch(spark: SparkSession, table_dir: str, batch_rows: DataFrame, batch_id: str) -> None:
    """Merge curated export rows of one batch. Merging it again changes nothing."""
    _add(partial_state(batch_rows).withColumn("batch", F.lit(batch_id)), table_dir)


def compact(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Write the table to a new folder with one state per deal, so that reading stays fast.

    One empty row for each batch keeps it on record. Merging goes on in the new
    folder; the old one is left as it is.
    """
    states = _states(spark, table_dir)
    folded = merge_states(states.where("deal_id IS NOT NULL")).withColumn("batch", F.lit(COMPACTED))
    batches = states.where(F.col("batch") != COMPACTED).select("batch").distinct()
    _add(folded.unionByName(batches, allowMissingColumns=True), new_dir)


def read_deal_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current deal table with its public columns and outcome flags."""
    deals = merge_states(_states(spark, table_dir).where("deal_id IS NOT NULL"))
    deals = deals.withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0.0)))
    stage = F.col("stage")
    return deals.select(
        *TABLE_COLUMNS[:-2],
        (is_real_sale() & ~F.coalesce(F.col("is_trial"), F.lit(False))).alias("is_won"),
        (stage.isNull() | ~stage.isin(LOST, PAYMENT_DONE)).alias("is_active"))


def upsert_in_batches(spark: SparkSession, table_dir: str, raw_rows: DataFrame,
                      batch_of: str = "month") -> DataFrame:
    """Merge raw export rows in batches by modified_time that are not merged yet.

    ``batch_of`` is ``month`` or ``day``; rows without a time form a batch of
    their own. A batch is named with its number of rows and the last of them,
    so a period that has grown is merged again. All open batches are written by
    one job; only the names of batches reach the driver.
    """
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}[batch_of]
    rows = curate_deal_rows(raw_rows).withColumn(
        "period", F.coalesce(F.date_format("modified_time", fmt), F.lit("undated")))
    name = F.concat_ws(":", "period", F.count("*"), F.max("row_seq"))
    batches = rows.groupBy("period").agg(name.alias("batch"))
    done = merged_batches(spark, table_dir)
    names = [r for r in batches.collect() if r.batch not in done]
    if names:
        waiting = spark.createDataFrame(names, batches.schema)
        # One row per open period.
        _add(partial_state(rows.join(F.broadcast(waiting), "period"), "batch"), table_dir)
    return read_deal_table(spark, table_dir)
