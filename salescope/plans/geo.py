"""Geography report jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import geo as G
from salescope.sources import load_geo, output_root
from salescope.sources.exports import CURATED_GEO_COLUMNS
from salescope.sources.tables import write_and_read


def load_geo_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated geo table: country names, revenue and success rate."""
    geo = load_geo(spark, data_dir).select(*CURATED_GEO_COLUMNS)
    return write_and_read(spark, geo, output_root(spark, data_dir, "curated_geo"))


def geo_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities, deals, successes, revenue and conversion over all rows."""
    return G.geo_kpis(load_geo(spark, data_dir))


def geo_filtered_kpis(spark: SparkSession, data_dir: str, country: str | None = "Germany",
                      level: str | None = "B1", source: str | None = None,
                      month: str | None = None) -> DataFrame:
    """KPIs of a static-mode selection after the top-city cap."""
    geo = G.filter_geo(load_geo(spark, data_dir), country, level, source, month, "static")
    return G.geo_kpis(G.cap_top_cities(geo))


def geo_center(spark: SparkSession, data_dir: str, country: str = "Germany") -> DataFrame:
    """Unweighted mean coordinates of one country's rows (the map centre)."""
    return G.geo_center(G.filter_geo(load_geo(spark, data_dir), country=country))


def cap_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Above 500 rows, only the rows of the 500 cities with most deals; else all rows."""
    return G.cap_top_cities(load_geo(spark, data_dir)).select(
        "city", "country", "lat", "lng", "created_month", "language_level", "top_source",
        "deal_count", "success_count", "avg_amount", "revenue", "success_rate")


def geo_points(spark: SparkSession, data_dir: str, country: str | None = "Germany",
               level: str | None = None, source: str | None = None,
               month: str | None = None) -> DataFrame:
    """Capped map points of one country with marker sizes (static mode)."""
    geo = G.filter_geo(load_geo(spark, data_dir), country, level, source, month, "static")
    return G.geo_points(G.cap_top_cities(geo), "static")


def geo_animation_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped map points of all countries, one frame per month, with marker sizes."""
    return G.animation_frames(G.cap_top_cities(load_geo(spark, data_dir)))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography KPIs per country name."""
    return G.summary_by(load_geo(spark, data_dir), "country")


def language_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography KPIs per language level."""
    return G.summary_by(load_geo(spark, data_dir), "language_level")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cities with most deals, with successes, revenue and conversion."""
    return G.top_cities(load_geo(spark, data_dir))


def city_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, conversion and revenue per large city, the towns nearest to it included."""
    return G.city_catchments(load_geo(spark, data_dir))
