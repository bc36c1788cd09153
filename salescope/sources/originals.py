"""Read the exports under the headings that the CRM and the phone system give them.

Original files differ from the package's own tables in their column names, in
times that may be whole numbers of nanoseconds, in response times that are real
durations, and in that no column numbers the deal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import ntz_micros
from salescope.operators.ranking import positions
from salescope.sources import schemas
from salescope.sources.exports import curate_calls, curate_deal_rows, curate_geo

DEAL_HEADINGS = {
    "Id": "deal_id", "Created Time": "created_time", "Closing Date": "closing_date",
    "Deal Owner Name": "manager", "Contact Name": "contact", "Stage": "stage",
    "Source": "source", "Campaign": "campaign", "Product": "product",
    "Education Type": "education_type", "Initial Amount Paid": "amount_paid",
    "Offer Total Amount": "offer_total", "SLA": "sla", "_month": "spend_month",
    "Spend": "spend", "Impressions": "impressions", "Clicks": "clicks",
}
CALL_HEADINGS = {
    "Id": "call_id", "Call Start Time": "call_start", "Call Owner Name": "manager",
    "Call Type": "call_type", "Call Duration (in seconds)": "duration_s",
}
GEO_HEADINGS = {
    "City": "city", "Created Month": "created_month", "Deutsch_Level_Clean": "language_level",
    "Source_top": "top_source",
}
UNITS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}
EPOCH = "1970-01-01 00:00:00"
FILE_ROWS_BITS = 40


def wall_time(column: str, kind: T.DataType, unit: str) -> Column:
    """A time as ``timestamp_ntz``, cut to microseconds; whole numbers count ``unit`` since 1970."""
    if not isinstance(kind, T.LongType):
        return F.col(column).cast("timestamp_ntz")
    micros = F.floor(F.col(column).cast("decimal(20,0)") * 1_000_000 / UNITS_PER_SECOND[unit])
    seconds = (micros / 1_000_000).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def duration_hours(column: str, kind: T.DataType, unit: str) -> Column:
    """A duration in hours; whole numbers count ``unit``."""
    if isinstance(kind, T.DayTimeIntervalType):
        return ntz_micros(F.lit(EPOCH).cast("timestamp_ntz") + F.col(column)) / 3.6e9
    return F.col(column) / (3600.0 * UNITS_PER_SECOND[unit])


def renamed(raw: DataFrame, headings: dict[str, str], schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` that ``raw`` has, by their original or their own names."""
    own = {new: old for old, new in headings.items()}
    found = {field.name: own.get(field.name, field.name) for field in schema}
    return raw.select(*[F.col(f"`{old}`").alias(new) for new, old in found.items() if old in raw.columns])


def completed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """All columns of ``schema`` in its types; NULL where ``df`` lacks one."""
    return df.select(*[(F.col(field.name) if field.name in df.columns else F.lit(None))
                       .cast(field.dataType).alias(field.name) for field in schema])


def with_row_numbers(raw: DataFrame) -> DataFrame:
    """Add ``row_seq``, which rises with the file (shorter names first, then by name, so that
    part 100000 follows part 99999) and with the row's place in it."""
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_index"))
    files = positions(placed.select("_file").distinct(), [F.length("_file"), F.col("_file")],
                      name="_place")
    # One row per file: never more than the list of files from which the scan is planned.
    seq = F.shiftleft(F.col("_place").cast("long"), FILE_ROWS_BITS) + F.col("_index")
    return placed.join(F.broadcast(files), "_file").withColumn("row_seq", seq).drop("_file", "_index", "_place")


def load_original_deal_rows(spark: SparkSession, path: str, unit: str = "ns") -> DataFrame:
    """Curated deal rows of an original export; file order stands in for a missing ``row_seq``."""
    raw = spark.read.parquet(path)
    rows = renamed(raw if "row_seq" in raw.columns else with_row_numbers(raw), DEAL_HEADINGS, schemas.DEAL_ROWS)
    kinds = {field.name: field.dataType for field in rows.schema}
    for name in ("created_time", "modified_time", "closing_date"):
        if name in kinds:
            rows = rows.withColumn(name, wall_time(name, kinds[name], unit))
    if isinstance(kinds.get("sla", T.StringType()), T.StringType):
        return curate_deal_rows(completed(rows, schemas.DEAL_ROWS))
    hours = duration_hours("sla", kinds["sla"], unit)
    return curate_deal_rows(completed(rows.withColumn("sla", hours), schemas.DEAL_ROWS), F.col("sla").cast("double"))


def load_original_calls(spark: SparkSession, path: str, unit: str = "ns") -> DataFrame:
    """Curated calls of an original export, whose start is text or a time."""
    calls = renamed(spark.read.parquet(path), CALL_HEADINGS, schemas.CALLS)
    kind = calls.schema["call_start"].dataType
    if not isinstance(kind, T.StringType):
        calls = calls.withColumn("call_start", F.date_format(
            wall_time("call_start", kind, unit), "yyyy-MM-dd HH:mm:ss"))
    return curate_calls(completed(calls, schemas.CALLS))


def load_original_geo(spark: SparkSession, path: str) -> DataFrame:
    """Curated city aggregates of an original export."""
    return curate_geo(completed(renamed(spark.read.parquet(path), GEO_HEADINGS, schemas.GEO), schemas.GEO))
