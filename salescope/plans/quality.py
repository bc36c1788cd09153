"""Data-quality jobs over the raw exports: profile, quarantine, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import names as N
from salescope.operators import quality as Q
from salescope.sources import load_calls, load_deal_rows, output_root, read_calls, read_deal_rows
from salescope.sources.tables import write_and_read, write_table


def deal_rows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: rows, NULLs, distinct values and unreadable text."""
    return Q.deal_rows_profile(read_deal_rows(spark, data_dir))


def quarantine_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of the deal export, written beside the curated rows."""
    q = Q.quarantine_deal_rows(read_deal_rows(spark, data_dir))
    return write_and_read(spark, q, output_root(spark, data_dir, "quarantine_rows"))


def quarantine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of the call log."""
    q = Q.quarantine_calls(read_calls(spark, data_dir))
    return write_and_read(spark, q, output_root(spark, data_dir, "quarantine_calls"))


def call_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ids exported more than once, with copies and whether they are identical."""
    return Q.call_duplicates(read_calls(spark, data_dir))


def unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling per manager, source, campaign and product; also writes the deal rows and
    calls with the unified names beside the original ones."""
    rows, calls = load_deal_rows(spark, data_dir), load_calls(spark, data_dir)
    root = output_root(spark, data_dir, "unified")
    names = write_and_read(spark, N.name_table(rows, calls), f"{root}/names")
    write_table(N.with_unified_names(rows, names, N.DEAL_FIELDS), f"{root}/deal_rows")
    write_table(N.with_unified_names(calls, names, ["manager"]), f"{root}/calls")
    return names
