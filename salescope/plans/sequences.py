"""Jobs over each deal's rows in export or activity order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import sequence as S
from salescope.sources import load_deal_rows


def late_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows re-exported over 30 days after the deal's earlier rows, and whether they change its
    stage.
    """
    return S.late_export_rows(load_deal_rows(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changes between neighbouring rows of each deal, counted with the deals showing them.
    """
    return S.stage_transitions(load_deal_rows(spark, data_dir))


def deal_stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's rows split into sessions at 72-hour gaps, with span and stage progress."""
    return S.deal_stage_sessions(load_deal_rows(spark, data_dir))
