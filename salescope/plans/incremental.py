"""Incremental maintenance of the deal table from batches of the export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salescope.sources import output_root, read_deal_rows
from salescope.streaming.deal_table import upsert_in_batches


def upsert_deal_table(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                      batch_of: str = "month") -> DataFrame:
    """Merge the export into the deal table in batches by modified_time.

    Without ``table_dir`` a new table is built under the output folder; with
    it, batches that the table already holds are skipped, which is how an
    interrupted run resumes.
    """
    table_dir = table_dir or output_root(spark, data_dir, "deal_table", uuid.uuid4().hex[:12])
    return upsert_in_batches(spark, table_dir, read_deal_rows(spark, data_dir), batch_of)
