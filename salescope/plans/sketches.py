"""Sketch-based jobs: approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import sketches as K
from salescope.sources import load_calls, load_deal_rows


def approx_distinct_contacts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contacts creating deals per month."""
    return K.approx_distinct_contacts_by_month(load_deal_rows(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, approximate distinct contacts and deals per campaign."""
    return K.approx_campaign_reach(load_deal_rows(spark, data_dir))


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile call duration per manager."""
    return K.approx_call_duration_quantiles(load_calls(spark, data_dir))
