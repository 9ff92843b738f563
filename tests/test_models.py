"""Tests for model quality on holdout rows and model behavior with minimal training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from stallbook.models.categories import suggest_categories
from stallbook.models.segments import FEATURE_COLUMNS, segment_listings
from stallbook.models.selling import estimate_prices, predict_sale_probabilities
from stallbook.schemas import LISTINGS
from stallbook.sources.datasets import load
from tests.support import make_df, values


@pytest.fixture
def listings(spark, medium_data):
    return load(spark, medium_data, LISTINGS)


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id").sort_index()


def replace_holdout_labels(listings, label_column, label):
    return listings.withColumn(
        label_column, when(col("id") % 5 == 0, label).otherwise(col(label_column))
    )


def test_sale_probabilities_meet_holdout_auc_and_calibration_thresholds(listings):
    scored = to_pandas_by_id(predict_sale_probabilities(listings))
    holdout = scored[scored.held_out]
    sold = holdout.did_sell.astype(bool)
    auc = (holdout.sale_probability.rank()[sold].mean() - (sold.sum() + 1) / 2) / (
        ~sold
    ).sum()
    assert len(holdout) >= 500 and auc > 0.68
    assert holdout.sale_probability.mean() == pytest.approx(sold.mean(), abs=0.05)

    archived_as_sold = when(col("status") == "archived", "sold").otherwise(
        col("status")
    )
    rescored = to_pandas_by_id(
        predict_sale_probabilities(
            replace_holdout_labels(listings, "status", archived_as_sold)
        )
    )
    assert np.allclose(rescored.sale_probability, scored.sale_probability, atol=1e-9)


def test_price_estimates_beat_median_baseline_on_holdout(listings):
    scored = to_pandas_by_id(estimate_prices(listings))
    holdout = scored[scored.held_out]
    median = scored[~scored.held_out].actual_price.median()
    log_mae = np.log(holdout.estimated_price / holdout.actual_price).abs().mean()
    assert (
        len(holdout) >= 300
        and log_mae < 0.6 * np.log(median / holdout.actual_price).abs().mean()
    )

    rescored = to_pandas_by_id(
        estimate_prices(
            replace_holdout_labels(listings, "sold_price", col("sold_price") * 1000)
        )
    )
    assert np.allclose(rescored.estimated_price, scored.estimated_price)


def test_category_suggestions_meet_holdout_accuracy_threshold(listings, request):
    scored = to_pandas_by_id(suggest_categories(listings))
    holdout = scored[scored.held_out]
    assert (
        len(holdout) >= 500
        and (holdout.suggested_category == holdout.known_category).mean() > 0.85
    )

    request.getfixturevalue("as_if_large")
    rescored = to_pandas_by_id(
        suggest_categories(replace_holdout_labels(listings, "category", "elsewhere"))
    )
    assert rescored.suggested_category.equals(scored.suggested_category)


def test_segments_are_compact_and_report_distance_to_centroid(listings):
    segments = to_pandas_by_id(segment_listings(listings))
    features = np.log1p(
        to_pandas_by_id(listings.where("status = 'listed'"))[list(FEATURE_COLUMNS)]
        .fillna(0)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        segments.distance, distances[np.arange(len(segments)), segments.segment]
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    assert (segments.distance**2).sum() <= 0.5 * (features.to_numpy() ** 2).sum()


def test_every_row_gets_a_valid_prediction(spark, data_dir):
    listings = load(spark, data_dir, LISTINGS)
    assert (
        to_pandas_by_id(predict_sale_probabilities(listings))
        .sale_probability.between(0, 1)
        .all()
    )
    assert (
        to_pandas_by_id(estimate_prices(listings))
        .estimated_price.between(0, np.inf, inclusive="neither")
        .all()
    )
    categories = to_pandas_by_id(suggest_categories(listings))
    assert set(categories.suggested_category) <= set(
        categories[~categories.held_out].known_category.dropna()
    )
    segments = to_pandas_by_id(segment_listings(listings))
    assert segments.segment.between(0, 5).all() and np.isfinite(segments.distance).all()


def test_models_fit_on_single_training_example(spark):
    sale = {
        "id": 1,
        "status": "sold",
        "sold_price": 8.0,
        "title": "lamp",
        "category": " Home",
    }
    listings = make_df(
        spark, LISTINGS, [sale, {"id": 2, "status": "listed", "title": "?"}]
    )
    assert values(
        predict_sale_probabilities(listings), "sale_probability"
    ) == pytest.approx([2 / 3] * 2)
    assert values(estimate_prices(listings), "estimated_price") == pytest.approx(
        [8.0] * 2
    )
    assert values(suggest_categories(listings), "suggested_category") == ["home"] * 2
    assert values(segment_listings(listings)) == [(2, 0, 0.0)]
