"""A trained price model plugged in as a scorer.

The valuation jobs accept any scorer.  This module trains a Spark ML
pipeline on the market (retention share explained by age, mileage and
province) and adapts the fitted ``PipelineModel`` to the scorer interface:
each request is expanded over the model's provinces, featurised with column
expressions and scored by ``transform``, all inside Spark.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.functions import years_between
from autovalue.operators.scoring import SHARE_BOUNDS, Scorer, priced_requests

FEATURES = ["age", "mile", "province_vec"]


def retention_pipeline() -> Pipeline:
    """Province one-hot plus age and mileage, regressed linearly on the retention share."""
    return Pipeline(stages=[
        StringIndexer(inputCol="province", outputCol="province_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["province_idx"], outputCols=["province_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="share", predictionCol="predicted_share"),
    ])


def train_retention_model(clean: DataFrame) -> PipelineModel:
    """Fit the pipeline on clean listings with a province (distributed training)."""
    rows = clean.where(F.col("province").isNotNull()).select(
        "province",
        F.col("user_years").cast("double").alias("age"),
        F.col("mile").cast("double").alias("mile"),
        F.col("quotes_p").cast("double").alias("share"),
    )
    return retention_pipeline().fit(rows)


def model_provinces(model: PipelineModel) -> list[str]:
    """Provinces the model was trained on (its parameters, not data)."""
    return list(model.stages[0].labelsArray[0])


def pipeline_scorer(model: PipelineModel, catalog: DataFrame, auction_share: float = 0.9,
                    bounds=SHARE_BOUNDS) -> Scorer:
    """Scorer from a fitted retention pipeline.

    ``fb`` is the list price times the predicted share (limited to
    ``bounds``); ``pm`` is ``fb`` times ``auction_share``, the auction price
    as a share of the listing price.  Both are half even at 4 places.
    """
    provinces = model_provinces(model)
    lo, hi = (float(b) for b in bounds)

    def score(requests: DataFrame) -> DataFrame:
        base = ["select_model_id", "select_regDate", "select_mile", "select_partition_month"]
        others = [c for c in requests.columns if c not in base and c != "car_id"]
        tail = ["car_id"] if "car_id" in requests.columns else []
        expanded = priced_requests(requests, catalog).withColumn(
            "province", F.explode(F.array(*[F.lit(p) for p in provinces]))
        )
        features = expanded.withColumn("age", years_between("select_partition_month", "select_regDate").cast("double")) \
            .withColumn("mile", F.col("select_mile").cast("double"))
        complete = F.col("age").isNotNull() & F.col("mile").isNotNull()
        scored = model.transform(features.where(complete)).unionByName(
            features.where(~complete).withColumn("predicted_share", F.lit(None).cast("double")),
            allowMissingColumns=True,
        )
        share = F.least(F.greatest(F.col("predicted_share"), F.lit(lo)), F.lit(hi))
        share = F.when(F.col("predicted_share").isNotNull(), share).cast("decimal(10,6)")
        fb = F.bround(F.col("select_model_price") * share, 4).cast("decimal(12,4)")
        out = scored.withColumn("fb", fb).withColumn(
            "pm", F.bround(F.col("fb") * F.lit(Decimal(str(auction_share))), 4).cast("decimal(12,4)")
        )
        return out.select(*base, "select_model_name", "select_model_price", "province", "fb", "pm", *others, *tail)

    return score
