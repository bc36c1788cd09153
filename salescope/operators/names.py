"""One spelling for names that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEAL_FIELDS = ["manager", "source", "campaign", "product"]


def plain_name(value: Column | str) -> Column:
    """The name in lower case with single spaces inside and none around it."""
    return F.lower(F.trim(F.regexp_replace(value, r"(?U)\s+", " ")))


def name_table(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``field, value, rows, unified`` for every distinct value of the name fields.

    ``unified`` is the spelling with the most rows, ties by binary order. A
    repeated export of a call counts once.
    """
    counts = [rows.groupBy(F.lit(field).alias("field"), F.col(field).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")) for field in DEAL_FIELDS]
    counts.append(calls.select("call_id", "manager").distinct()
                  .groupBy(F.lit("manager").alias("field"), F.col("manager").alias("value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
    values = counts[0]
    for more in counts[1:]:
        values = values.union(more)
    values = (values.where("value IS NOT NULL").groupBy("field", "value").agg(F.sum("rows").alias("rows"))
              .withColumn("_name", plain_name("value")))
    best = values.groupBy("field", "_name").agg(
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("unified"))
    return values.join(best, ["field", "_name"]).select("field", "value", "rows", "unified")


def with_unified_names(df: DataFrame, names: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``<field>_unified`` beside each of ``fields``. Only spellings that change are joined."""
    changed = names.where("value <> unified")
    for field in fields:
        own = changed.where(F.col("field") == field).select(
            F.col("value").alias(field), F.col("unified").alias("_unified"))
        df = (df.join(own, field, "left").withColumn(f"{field}_unified", F.coalesce("_unified", field))
              .drop("_unified"))
    return df
