"""Import of exports that still carry their original headings and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.deals import collapse_deals
from salescope.sources import originals, output_root
from salescope.sources.tables import write_and_read, write_table

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def import_original_exports(spark: SparkSession, deals: str, calls: str, geo: str,
                            unit: str = "ns") -> DataFrame:
    """Write the curated row, call and city tables of three original exports; return the deals.

    ``deals``, ``calls`` and ``geo`` are Parquet files or folders. Times and
    durations stored as whole numbers count ``unit`` (s, ms, us or ns).
    """
    root = output_root(spark, deals, "imported")
    before = spark.conf.get(NANOS_AS_LONG)
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        rows = write_and_read(spark, originals.load_original_deal_rows(spark, deals, unit),
                              f"{root}/curated_rows", partition_by=["created_month"])
        write_table(originals.load_original_calls(spark, calls, unit), f"{root}/curated_calls",
                    partition_by=["call_month"])
        write_table(originals.load_original_geo(spark, geo), f"{root}/curated_geo")
    finally:
        spark.conf.set(NANOS_AS_LONG, before)
    return collapse_deals(rows).select(
        "deal_id", "stage", "manager", "contact", "source", "campaign", "product", "education_type",
        "closing_type", "amount_paid", "offer_total", "sla_hours", "closing_date", "created_time", "is_won")
