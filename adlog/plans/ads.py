"""Jobs on bids, shown ads and clicks, one function per job."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.operators import bids, click_model, clicks
from adlog.plans import tables
from adlog.sources.log import read_log
from adlog.sources.workspace import fresh_folder

FIRST_DAY = "2026-03-07"


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression that led to each click and the time between them; clicks without one point to invalid traffic."""
    return clicks.click_attribution(tables.log(spark, data_dir))


def ad_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads once, twice and so on, and how many of them clicked."""
    return clicks.ad_frequency(tables.log(spark, data_dir))


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bids win per ad platform and slot type, and at what prices."""
    return bids.bid_landscape(tables.log(spark, data_dir))


def learn_clicks_job(spark: SparkSession, log_path: str, before: str, model_path: str) -> None:
    """Learns from the shown ads of the days before ``before`` and saves the model at ``model_path``, which must not exist."""
    past = click_model.shown_ads(read_log(spark, log_path)).where(F.col("day") < before)
    click_model.fit(past).save(model_path)


def predict_clicks_job(spark: SparkSession, log_path: str, since: str, model_path: str) -> DataFrame:
    """The chance of a click for the shown ads from day ``since`` on, by a saved model."""
    coming = click_model.shown_ads(read_log(spark, log_path)).where(F.col("day") >= since)
    return click_model.predict(coming, PipelineModel.load(model_path))


def click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the ads of the last days are clicked, learned from the days before."""
    path, model = tables.table_path(data_dir, tables.LOG), fresh_folder(spark, "click-model")
    learn_clicks_job(spark, path, FIRST_DAY, model)
    return predict_clicks_job(spark, path, FIRST_DAY, model)
