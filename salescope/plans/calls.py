"""Call report jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import calls as C
from salescope.operators.selection import filter_equals, filter_period
from salescope.sources import load_calls, output_root
from salescope.sources.exports import CURATED_CALL_COLUMNS
from salescope.sources.tables import write_and_read


def load_calls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated call table: parsed start time and calendar parts, repeats kept.

    Partitioned by call month, so period selections read only their months.
    """
    calls = load_calls(spark, data_dir).select(*CURATED_CALL_COLUMNS)
    table = write_and_read(spark, calls, output_root(spark, data_dir, "curated_calls"),
                           partition_by=["call_month"])
    return table.select(*CURATED_CALL_COLUMNS)


def call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean duration, meaningful share, short-call mean and active managers over all calls.
    """
    return C.call_kpis(load_calls(spark, data_dir))


def meaningful_call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call KPIs over calls of at least 3 seconds."""
    return C.call_kpis(C.filter_call_duration(load_calls(spark, data_dir), "meaningful"))


def short_call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call KPIs over calls under 5 seconds."""
    return C.call_kpis(C.filter_call_duration(load_calls(spark, data_dir), "short"))


def filtered_call_kpis(spark: SparkSession, data_dir: str, call_type: str | None = "Outbound",
                       start: str | None = "2024-01", end: str | None = "2024-06",
                       manager: str | None = None, mode: str = "all") -> DataFrame:
    """Call KPIs of a selection: period, manager, call type and duration class."""
    calls = filter_period(load_calls(spark, data_dir), start, end, month_col="call_month")
    calls = filter_equals(calls, manager=manager, call_type=call_type)
    return C.call_kpis(C.filter_call_duration(calls, mode))


def calls_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per hour of day (hours without calls absent)."""
    return C.calls_by_hour(load_calls(spark, data_dir))


def calls_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per month; calls without a readable start form the NULL month."""
    return C.calls_by_month(load_calls(spark, data_dir))


def calls_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per weekday, seven rows Monday to Sunday, NULL for a day without calls."""
    return C.calls_by_weekday(load_calls(spark, data_dir))


def call_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per type with its share of typed calls."""
    return C.call_type_mix(load_calls(spark, data_dir))


def manager_call_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call owners ranked by meaningful share, with calls and mean duration."""
    return C.manager_call_performance(load_calls(spark, data_dir))


def call_hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and meaningful share per weekday and hour."""
    return C.call_hour_weekday_matrix(load_calls(spark, data_dir))
