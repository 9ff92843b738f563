"""Predict sale probability and sale price with two linear models trained on the cluster using MLlib."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    unwrap_udt,
    when,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.numbers import is_finite
from stallbook.functions.status import has_status
from stallbook.models.features import is_held_out, size_terms, build_term_hasher, terms
from stallbook.session import cached

_NUMERIC_FEATURES = (
    "list_price",
    "bin_price",
    "views",
    "watchers",
    "bids",
    "quantity",
    "relist_count",
)

# L2 regularization strength, expressed as a number of pseudo-examples, so rare terms shrink more than common
# ones. The sale label is noisier than the price and needs stronger regularization.
_SALE_REGULARIZATION = 50.0
_PRICE_REGULARIZATION = 2.0
_TRAINING_PARAMS = {"standardization": False, "maxIter": 30, "tol": 1e-4}

# Estimate used when there are no sales to train on.
_FALLBACK_PRICE = 1.0


def predict_sale_probabilities(listings: DataFrame) -> DataFrame:
    """Train on ended listings and predict the sale probability of both active and ended listings."""
    did_sell = when(~has_status("listed"), has_status("sold"))
    df = listings.filter(has_status("listed", "sold", "archived")).select(
        "id",
        did_sell.alias("did_sell"),
        is_held_out(did_sell.isNotNull()).alias("held_out"),
        concat(terms(), *map(size_terms, _NUMERIC_FEATURES)).alias("terms"),
    )
    examples = df.filter(~col("held_out")).withColumn(
        "label", col("did_sell").cast("double")
    )
    with cached(examples.filter(not_null("label"))) as train_df:
        count, sold_count = train_df.agg(F.count("*"), count_if("did_sell")).first()
        if 0 < sold_count < count:
            stages = [
                build_term_hasher("features"),
                LogisticRegression(
                    regParam=_SALE_REGULARIZATION / count, **_TRAINING_PARAMS
                ),
            ]
            df = _with_score(df, Pipeline(stages=stages).fit(train_df))
            probability = 1 / (1 + exp(-col("score")))
        else:
            probability = lit((sold_count + 1) / (count + 2))
    return df.select(
        "id", "did_sell", "held_out", probability.alias("sale_probability")
    )


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Train on past sales and estimate prices for those sales and for active and draft listings.

    The model predicts the log price, clipped to the range seen in training.
    """
    actual_price = when(
        has_status("sold") & is_finite("sold_price") & (col("sold_price") > 0),
        col("sold_price"),
    )
    df = listings.filter(
        has_status("listed", "draft") | actual_price.isNotNull()
    ).select(
        "id",
        actual_price.alias("actual_price"),
        is_held_out(actual_price.isNotNull()).alias("held_out"),
        terms().alias("terms"),
    )
    examples = df.filter(~col("held_out")).select(
        "terms", log("actual_price").alias("label")
    )
    with cached(examples.filter(not_null("label"))) as train_df:
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if count and min_label < max_label:
            stages = [
                build_term_hasher("features"),
                LinearRegression(
                    solver="l-bfgs",
                    regParam=_PRICE_REGULARIZATION / count,
                    **_TRAINING_PARAMS
                ),
            ]
            df = _with_score(df, Pipeline(stages=stages).fit(train_df))
            log_price = greatest(least("score", lit(max_label)), lit(min_label))
        else:
            log_price = lit(min_label if count else math.log(_FALLBACK_PRICE))
    return df.select(
        "id", "actual_price", "held_out", exp(log_price).alias("estimated_price")
    )


def _with_score(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add `score`, the weighted sum of the features plus the intercept, from the pipeline's final linear model.

    The model's own transform would serialize its training summary, including the session, to the executors.
    That fails in any session that has observed metrics, which every write to a store does.
    """
    *feature_stages, model = pipeline.stages
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(),
        inputCol="features",
        outputCol="weighted",
    )
    score = aggregate(
        unwrap_udt("weighted")["values"], lit(model.intercept), lambda acc, x: acc + x
    )
    return (
        PipelineModel([*feature_stages, scaler])
        .transform(df)
        .withColumn("score", score)
    )
