"""Read the raw exports with declared schemas and derive the curated columns.

``read_*`` scans one export; ``curate_*`` is the pure transformation to the
curated table; ``load_*`` is both. Parquet scans keep column pruning and
filter pushdown, since every derived column is a plain projection.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import (duration_text_hours, month_text, nan_to_null,
                                 parse_timestamp_text, read_number, weekday_name)
from salescope.sources import schemas

DEAL_ROWS_FILE = "deal_rows.parquet"
CALLS_FILE = "crm_calls.parquet"
GEO_FILE = "geo_deals.parquet"

# Column order of the curated row table. modified_time is kept beside them for
# the incremental jobs (late rows, upserts, streams).
CURATED_ROW_COLUMNS = [
    "row_seq", "deal_id", "created_time", "created_month", "closing_date", "manager",
    "contact", "stage", "source", "campaign", "product", "education_type", "amount_paid",
    "offer_total", "is_trial", "is_demo_payment", "has_payment", "closing_type",
    "sla_hours", "spend_month", "spend_text", "spend", "impressions", "clicks",
    "is_real_paid",
]
CURATED_CALL_COLUMNS = [
    "call_id", "call_start", "call_month", "call_weekday", "call_hour", "manager",
    "call_type", "duration_s", "deal_id",
]
CURATED_GEO_COLUMNS = [
    "city", "country_iso2", "country", "lat", "lng", "created_month", "language_level",
    "top_source", "deal_count", "success_count", "avg_amount", "revenue", "success_rate",
]

# ISO-2 codes the geography report names; any other code, or none, is
# reported as OTHER_COUNTRIES.
COUNTRY_NAMES = {
    "AE": "UAE", "US": "USA", "GB": "UK", "CZ": "Czech Republic", "DE": "Germany",
    "AT": "Austria", "SK": "Slovakia", "PL": "Poland", "ME": "Montenegro", "RS": "Serbia",
    "NL": "Netherlands", "HU": "Hungary", "FR": "France", "LV": "Latvia", "IL": "Israel",
    "TH": "Thailand", "BE": "Belgium", "MD": "Moldova", "RU": "Russia", "UA": "Ukraine",
    "BY": "Belarus", "KZ": "Kazakhstan", "RO": "Romania", "BG": "Bulgaria", "IT": "Italy",
    "ES": "Spain", "CH": "Switzerland", "DK": "Denmark", "SE": "Sweden", "NO": "Norway",
    "FI": "Finland",
}
OTHER_COUNTRIES = "Other countries"


def _path(location: str, file_name: str) -> str:
    """An export folder resolves to its standard file name; a file path is used as is."""
    if location.endswith(".parquet"):
        return location
    return os.path.join(location, file_name)


def read_deal_rows(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.DEAL_ROWS).parquet(_path(location, DEAL_ROWS_FILE))


def read_calls(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.CALLS).parquet(_path(location, CALLS_FILE))


def read_geo(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.GEO).parquet(_path(location, GEO_FILE))


def real_paid_row_flag(amount: Column, is_trial: Column, is_demo: Column) -> Column:
    """Row-level paid flag: amount above 9, neither trial nor demo; NULLs give false."""
    return F.coalesce((amount > 9) & ~is_trial & ~is_demo, F.lit(False))


def curate_deal_rows(raw: DataFrame, sla_hours: Column | None = None) -> DataFrame:
    """Raw deal export rows to curated rows (one output row per input row).

    ``sla_hours`` replaces the reading of the text in ``sla``.
    """
    amount = nan_to_null("amount_paid")
    return raw.select(
        "row_seq", "deal_id", "created_time",
        month_text("created_time").alias("created_month"),
        "closing_date", "manager", "contact", "stage", "source", "campaign", "product",
        "education_type", amount.alias("amount_paid"),
        nan_to_null("offer_total").alias("offer_total"),
        "is_trial", "is_demo_payment", "has_payment", "closing_type",
        (duration_text_hours("sla") if sla_hours is None else sla_hours).alias("sla_hours"),
        "spend_month",
        F.col("spend").alias("spend_text"),
        read_number("spend").alias("spend"),
        read_number("impressions").alias("impressions"),
        read_number("clicks").alias("clicks"),
        real_paid_row_flag(amount, F.col("is_trial"), F.col("is_demo_payment"))
        .alias("is_real_paid"),
        "modified_time",
    )


def curate_calls(raw: DataFrame) -> DataFrame:
    """Raw call log rows to curated calls with parsed start time and calendar parts."""
    start = parse_timestamp_text("call_start")
    return (raw
            .withColumn("call_start", start)
            .select(
                "call_id", "call_start",
                month_text("call_start").alias("call_month"),
                weekday_name("call_start").alias("call_weekday"),
                F.hour("call_start").alias("call_hour"),
                "manager", "call_type",
                nan_to_null("duration_s").alias("duration_s"),
                "deal_id"))


def country_name(code: Column | str) -> Column:
    """ISO-2 code to the report's country name; unknown or NULL codes are grouped."""
    pairs = []
    for iso, name in COUNTRY_NAMES.items():
        pairs += [F.lit(iso), F.lit(name)]
    code_col = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code_col), F.lit(OTHER_COUNTRIES))


def curate_geo(raw: DataFrame) -> DataFrame:
    """Geo aggregates with country name, revenue and success rate."""
    avg_amount = nan_to_null("avg_amount")
    return raw.select(
        "city", "country_iso2",
        country_name("country_iso2").alias("country"),
        nan_to_null("lat").alias("lat"), nan_to_null("lng").alias("lng"),
        "created_month", "language_level", "top_source", "deal_count", "success_count",
        avg_amount.alias("avg_amount"),
        (avg_amount * F.col("success_count")).alias("revenue"),
        F.when(F.col("deal_count") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("success_count").cast("double"),
                                F.col("deal_count").cast("double")) * 100.0)
        .alias("success_rate"),
    )


def load_deal_rows(spark: SparkSession, location: str) -> DataFrame:
    return curate_deal_rows(read_deal_rows(spark, location))


def load_calls(spark: SparkSession, location: str) -> DataFrame:
    return curate_calls(read_calls(spark, location))


def load_geo(spark: SparkSession, location: str) -> DataFrame:
    return curate_geo(read_geo(spark, location))
