"""How likely a shown ad is clicked, learned from past days.

A logistic model over what is known before an ad is shown. Shown ads are counted per combination of these
values first, so that learning, which reads its rows many times, reads few. The model is a Spark ML pipeline,
which can be saved, loaded and applied to a later log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.functions.moments import day
from adlog.functions.text import text
from adlog.operators.clicks import clicked, shown

FEATURES = ["appid", "adspacetype", "adplatformproviderid", "client", "provincename", "networkmannerid", "ispid", "devicetype"]
HASHED = 2**14
# How much a value's own clicks count against the clicks of all: higher numbers trust rare values less.
CAUTION = 0.002
SURE = 1e-6


def shown_ads(log: DataFrame) -> DataFrame:
    """Impressions and clicks with a readable day: ``sessionid``, ``requestdate``, ``day``, ``clicked`` and the features as text."""
    ads = log.where((shown() | clicked()) & day().isNotNull())
    values = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in FEATURES]
    return ads.select(text("sessionid").alias("sessionid"), "requestdate", day().alias("day"), clicked().cast("int").alias("clicked"), *values)


def fit(ads: DataFrame) -> PipelineModel:
    """The model of these shown ads. One click and one other ad without any features are added, so that any number of rows will do."""
    counts = ads.groupBy("clicked", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("uses"))
    blank = [F.lit("").alias(x) for x in FEATURES]
    added = ads.sparkSession.range(2).select(F.col("id").cast("int").alias("clicked"), *blank, F.lit(1.0).alias("uses"))
    rows = counts.unionByName(added).withColumn("clicked", F.col("clicked").cast("double"))
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASHED)
    learner = LogisticRegression(featuresCol="features", labelCol="clicked", weightCol="uses", regParam=CAUTION, maxIter=30, standardization=False)
    return Pipeline(stages=[hasher, learner]).fit(rows)


def predict(ads: DataFrame, model: PipelineModel) -> DataFrame:
    """``(sessionid, requestdate, clicked, probability)``: how likely each of these shown ads is clicked."""
    chance = F.get(vector_to_array("probability"), F.lit(1))
    scored = model.transform(ads.withColumnRenamed("clicked", "was_clicked"))
    return scored.select("sessionid", "requestdate", F.col("was_clicked").alias("clicked"), F.greatest(F.lit(SURE), F.least(F.lit(1 - SURE), chance)).alias("probability"))
