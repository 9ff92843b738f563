"""Queries that train and apply each model on the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.models import categories, segments, selling
from stallbook.schemas import LISTINGS
from stallbook.sources.datasets import load


def sale_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active listing's sale probability with a model trained on ended listings."""
    return selling.predict_sale_probabilities(load(spark, data_dir, LISTINGS))


def sold_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale prices for active and draft listings with a model trained on past sales."""
    return selling.estimate_prices(load(spark, data_dir, LISTINGS))


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every listing with a title, including those imported without a category."""
    return categories.suggest_categories(load(spark, data_dir, LISTINGS))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active listings into six segments by price and buyer interest."""
    return segments.segment_listings(load(spark, data_dir, LISTINGS))
