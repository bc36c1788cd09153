"""Jobs joining deal results with call activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import activity as A
from salescope.plans.deals import deals_of
from salescope.sources import load_calls


def deal_call_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal: distinct and meaningful calls, talk time and first call, beside its outcome."""
    return A.deal_call_activity(deals_of(spark, data_dir), load_calls(spark, data_dir))


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: deals and wins beside calls, distinct calls and meaningful share."""
    return A.manager_scorecard(deals_of(spark, data_dir), load_calls(spark, data_dir))


def manager_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager and month: deals created and won, calls and meaningful calls."""
    return A.manager_monthly_activity(deals_of(spark, data_dir), load_calls(spark, data_dir))


def call_attempts_to_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of call attempts: leads tried, reached and won."""
    return A.call_attempts_to_reach(deals_of(spark, data_dir), load_calls(spark, data_dir))
