"""Data-quality operators over the raw exports: profile, quarantine, duplicates.

Quarantine lists problems without removing the rows from the curated tables,
so every report still counts them the documented way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import is_duration_text, is_unreadable_number, parse_timestamp_text

NUMERIC_TEXT_COLUMNS = ["spend", "impressions", "clicks"]


def deal_rows_profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw deal export: rows, NULLs, distinct values, unreadable text.

    All columns are unpivoted to text and counted per (column, value) first,
    so a value repeated on many rows (or many NULLs) collapses map-side before
    the shuffle; one more aggregation turns value counts into column figures.
    """
    cols = raw.columns
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    name, value = F.col("column_name"), F.col("value")
    unreadable = (F.when(name.isin(*NUMERIC_TEXT_COLUMNS), is_unreadable_number(value))
                  .when(name == "sla", value.isNotNull() & ~is_duration_text(value))
                  .otherwise(F.lit(False)))
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.sum(F.when(unreadable, F.col("n"))), F.lit(0)).alias("unreadable"))
    return profile.select("column_name", F.col("rows").cast("bigint").alias("rows"),
                          F.col("nulls").cast("bigint").alias("nulls"), "distinct_values",
                          F.col("unreadable").cast("bigint").alias("unreadable"))


def quarantine_deal_rows(raw: DataFrame) -> DataFrame:
    """One row per (row, failed check) of the raw deal export."""
    checks = [F.when(is_unreadable_number(c), F.struct(F.lit(f"bad_{c}").alias("reason"),
                                                       F.col(c).alias("value")))
              for c in NUMERIC_TEXT_COLUMNS]
    checks.append(F.when(F.col("sla").isNotNull() & ~is_duration_text("sla"),
                         F.struct(F.lit("bad_sla").alias("reason"), F.col("sla").alias("value"))))
    checks.append(F.when(F.col("created_time").isNull(),
                         F.struct(F.lit("no_created_time").alias("reason"),
                                  F.lit(None).cast("string").alias("value"))))
    found = raw.select("row_seq", "deal_id",
                       F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("q"))
    return found.select("row_seq", "deal_id", "q.reason", "q.value")


def quarantine_calls(raw: DataFrame) -> DataFrame:
    """One row per (call, problem) of the raw call log; exact repeats give one row."""
    start = F.col("call_start")
    d = F.col("duration_s")
    checks = [
        F.when(parse_timestamp_text(start).isNull(),
               F.struct(F.lit("bad_start").alias("reason"), start.alias("value"))),
        F.when(d.isNull() | F.isnan(d),
               F.struct(F.lit("no_duration").alias("reason"),
                        F.lit(None).cast("string").alias("value"))),
        F.when(d < 0, F.struct(F.lit("negative_duration").alias("reason"),
                               F.lit(None).cast("string").alias("value"))),
    ]
    found = raw.select("call_id",
                       F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("q"))
    return found.select("call_id", "q.reason", "q.value").distinct()


def call_duplicates(raw: DataFrame) -> DataFrame:
    """Call ids exported more than once, with their copy count and whether the
    copies are identical in every column (NULL equal to NULL)."""
    row = F.struct(*[F.col(c) for c in raw.columns])
    return (raw.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).eqNullSafe(F.max(row)).alias("identical"))
        .filter(F.col("copies") >= 2))
