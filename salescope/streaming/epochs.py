"""Epoch-partitioned result tables written by ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescope.session import path_exists

EPOCH = "epoch"
COMPACTED = -1


def epoch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``epoch=<id>``.

    Dynamic partition overwrite replaces just that epoch, which makes a
    replayed batch idempotent.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(table_dir))
    return write


def read_epochs(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All epochs of a result table, read with the stream's schema; a stream
    that has not written yet gives an empty table."""
    full = StructType([*schema.fields, StructField(EPOCH, LongType(), True)])
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_dir)


def latest_per_key(spark: SparkSession, table_dir: str, key: list[str],
                   schema: StructType) -> DataFrame:
    """Current value of every key in a changelog table (its row of the latest
    epoch), a merge-on-read view of upserts written batch by batch."""
    table = read_epochs(spark, table_dir, schema)
    values = [c for c in table.columns if c not in key and c != EPOCH]
    latest = table.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]) \
        .select(*[c for c in table.columns if c != EPOCH])


def compact_epochs(spark: SparkSession, table_dir: str, new_dir: str, key: list[str],
                   schema: StructType) -> None:
    """Write the current value of every key to a new table, so that reads stop growing
    with the age of the stream.

    Run it between two runs of the stream, which then goes on with ``new_dir`` and
    its old checkpoint. The rows lie before epoch 0: a later epoch, also the last
    one when it is replayed, adds to them and wins. The old table is left as it is.
    """
    (latest_per_key(spark, table_dir, key, schema).withColumn(EPOCH, F.lit(COMPACTED).cast("bigint"))
     .write.partitionBy(EPOCH).parquet(new_dir))


def run_available(spark: SparkSession, query_builder, checkpoint_dir: str,
                  state_partitions: int | None = None):
    """Start a query that processes all available input, then stops.

    Stateful operators keep the partition count they start with (it is stored
    in the checkpoint, and adaptive execution does not change it). It defaults
    to the cluster's parallelism (its total cores) rather than the batch
    shuffle setting; the setting is applied only while the query starts.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        query = query_builder.option("checkpointLocation", checkpoint_dir) \
            .trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return query
