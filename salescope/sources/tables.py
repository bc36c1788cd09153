"""Curated and report tables on shared storage.

Tables are Parquet folders written with ``overwrite``: re-running a job
replaces its earlier output instead of appending to it. Reading a written
table back also cuts the lineage of long plans, which keeps recovery after a
lost executor cheap.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import shared_dir


def output_root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for jobs over one export folder, under the shared working folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return shared_dir(spark, "salescope", tag, *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table; ``overwrite`` replaces the whole table,
    including partitions the new data does not have. Rows of a partition are gathered
    before the write, large partitions in several tasks, so the number of files does
    not grow with the number of scan tasks."""
    if partition_by:
        df = df.hint("rebalance", *[F.col(name) for name in partition_by])
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table, with the lineage cut."""
    write_table(df, path, partition_by)
    return read_table(spark, path)
