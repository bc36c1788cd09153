"""Lead scoring: learn from closed deals which new leads are likely to pay.

Only fields known when a lead is created are used: source, campaign channel
and theme, manager and first-response time. Stage, amounts, flags and
closing fields would leak the outcome; product, education type and the
creation calendar carried no signal and only added noise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.deals import LOST, PAYMENT_DONE
from salescope.operators.selection import ntz_literal

CATEGORICAL = ["source", "campaign_channel", "campaign_theme", "manager", "sla_band"]
# Response-time bands in hours; the last band is open-ended.
SLA_BANDS = [1.0, 2.0, 4.0, 8.0, 16.0, 24.0, 48.0]
CUTOFF = dt.datetime(2024, 7, 1)


def lead_features(deals: DataFrame) -> DataFrame:
    """Creation-time features of collapsed deals."""
    sla = F.col("sla_hours")
    band = F.when(sla.isNull(), F.lit("none"))
    for b in SLA_BANDS:
        band = band.when(sla < b, F.lit(f"<{b:g}"))
    band = band.otherwise(F.lit("long"))
    # Campaign names carry a channel prefix and a theme token
    # ("soci_2024q1_exam_prep_03|utm..."); the full name is too sparse to learn.
    campaign = F.lower(F.split(F.coalesce(F.col("campaign"), F.lit("")), r"\|").getItem(0))
    derived = {
        "source": F.lower(F.trim(F.col("source"))),
        "campaign_channel": F.split(campaign, "_").getItem(0),
        "campaign_theme": F.regexp_extract(campaign, r"q\d_([a-z_]+?)_\d+$", 1),
        "manager": F.trim(F.col("manager")), "sla_band": band,
    }
    cols = [F.coalesce(F.nullif(derived[c], F.lit("")), F.lit("(none)")).alias(c)
            for c in CATEGORICAL]
    return deals.select(
        "deal_id", "stage", "is_won", "created_time", *cols,
        sla.isNull().cast("double").alias("sla_missing"),
        F.log1p(F.greatest(F.coalesce(sla, F.lit(0.0)), F.lit(0.0))).alias("sla_log"))


def lead_pipeline(reg_param: float = 0.2) -> Pipeline:
    cats = CATEGORICAL
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                        outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["sla_missing", "sla_log"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*idx, ohe, assemble, lr])


def training_set(features: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Deals created before the cut-off that reached a terminal stage."""
    return (features.filter((F.col("created_time") < ntz_literal(cutoff))
                            & F.col("stage").isin(PAYMENT_DONE, LOST))
            .withColumn("label", F.col("is_won").cast("double")))


def scoring_set(features: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Deals created from the cut-off on."""
    return features.filter(F.col("created_time") >= ntz_literal(cutoff))


def fit_lead_model(deals: DataFrame, cutoff: dt.datetime = CUTOFF) -> PipelineModel:
    return lead_pipeline().fit(training_set(lead_features(deals), cutoff))


def score_leads(model: PipelineModel, deals: DataFrame,
                cutoff: dt.datetime = CUTOFF) -> DataFrame:
    scored = model.transform(scoring_set(lead_features(deals), cutoff))
    return scored.select("deal_id", vector_to_array("probability")[1].alias("score"))
