"""Declared schemas of the three CRM exports.

Exports are always read with these schemas, never inferred, so a file with
a drifted column type fails loudly at the scan instead of producing silently
different numbers further down.
"""

from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def from_spec(spec: str) -> StructType:
    """A StructType from "name type, ..." (bigint, string, double, boolean, timestamp_ntz)."""
    types = {"bigint": LongType(), "string": StringType(), "double": DoubleType(),
             "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# CRM deal export joined to ad-spend lines: several rows per deal, file
# order given by row_seq. Measures of the ad-spend line arrive as text.
DEAL_ROWS = from_spec(
    "row_seq bigint, deal_id bigint, created_time timestamp_ntz, "
    "modified_time timestamp_ntz, closing_date timestamp_ntz, manager string, "
    "contact string, stage string, source string, campaign string, product string, "
    "education_type string, amount_paid double, offer_total double, is_trial boolean, "
    "is_demo_payment boolean, has_payment boolean, closing_type string, sla string, "
    "spend_month string, spend string, impressions string, clicks string")

# Telephony log export; call_start is text as exported.
CALLS = from_spec(
    "call_id bigint, call_start string, manager string, call_type string, "
    "duration_s double, deal_id bigint")

# Deals aggregated by city, month and language level, with coordinates.
GEO = from_spec(
    "city string, country_iso2 string, lat double, lng double, created_month string, "
    "language_level string, top_source string, deal_count bigint, success_count bigint, "
    "avg_amount double")
