"""Selection jobs: filter values and default periods of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.selection import facet_values as facets
from salescope.operators.selection import period_bounds as bounds
from salescope.sources import load_calls, load_deal_rows, load_geo


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter values offered by each report's selection controls."""
    rows = load_deal_rows(spark, data_dir)
    calls = load_calls(spark, data_dir)
    geo = load_geo(spark, data_dir)
    return facets({
        "deals_manager": (rows, "manager"), "deals_stage": (rows, "stage"),
        "deals_source": (rows, "source"), "deals_campaign": (rows, "campaign"),
        "marketing_education_type": (rows, "education_type"),
        "calls_manager": (calls, "manager"), "calls_type": (calls, "call_type"),
        "geo_country": (geo, "country"), "geo_level": (geo, "language_level"),
        "geo_source": (geo, "top_source"), "geo_month": (geo, "created_month"),
    })


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default report periods: first and last month of each export."""
    return bounds({
        "deals": (load_deal_rows(spark, data_dir), "created_month"),
        "calls": (load_calls(spark, data_dir), "call_month"),
        "geo": (load_geo(spark, data_dir), "created_month"),
    })
