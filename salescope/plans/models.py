"""Model jobs: lead scoring and call volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import forecast as FC
from salescope.operators import scoring as SC
from salescope.plans.deals import deals_of
from salescope.sources import load_calls, output_root
from salescope.sources.tables import write_and_read


def lead_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on deals closed before the cut-off, save the model, write the scores.

    A re-run replaces the saved model and the scored table.
    """
    root = output_root(spark, data_dir, "lead_scoring")
    deals = write_and_read(spark, deals_of(spark, data_dir), f"{root}/deals")
    model = SC.fit_lead_model(deals)
    model.write().overwrite().save(f"{root}/model")
    return write_and_read(spark, SC.score_leads(model, deals), f"{root}/scores")


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-manager daily call forecast for the next four weeks from the whole log."""
    return FC.call_volume_forecast(load_calls(spark, data_dir))
