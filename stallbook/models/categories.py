"""Predict a category for each title by weighted voting over its words.

The model is a table with one row per word, so neither the vocabulary nor the number of categories is
limited by the memory of one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    max_by,
    struct,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.text import blank_to_null, folded, trimmed, words
from stallbook.models.features import is_held_out
from stallbook.operators.keyed import fits_broadcast
from stallbook.operators.skew import salted_join
from stallbook.session import checkpointed

# Pseudo-count added to each word's total to down-weight rare words.
_VOTE_SMOOTHING = 3
# Weights are scaled to integers up to this value, so their sums do not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Return each word's most frequent category and a weight proportional to its squared confidence."""
    confidence = F.max("count") / (F.sum("count") + _VOTE_SMOOTHING)
    return (
        train_df.select(explode("words").alias("word"), "known_category")
        .groupBy("word", "known_category")
        .count()
        .groupBy("word")
        .agg(
            max_by("known_category", struct("count", "known_category")).alias(
                "category"
            ),
            (confidence * confidence * _VOTE_SCALE).cast("bigint").alias("weight"),
        )
    )


def suggest_categories(listings: DataFrame) -> DataFrame:
    """Return the known category, if any, and the predicted category for each listing with a title.

    Titles with no in-vocabulary words get the most frequent category. Without training data the suggestion is null.
    """
    known_category = blank_to_null(folded("category"))
    titles = checkpointed(
        listings.filter(trimmed("title") != "").select(
            "id",
            known_category.alias("known_category"),
            is_held_out(known_category.isNotNull()).alias("held_out"),
            words("title").alias("words"),
        )
    )
    train_df = titles.filter(~col("held_out")).filter(not_null("known_category"))
    category_counts = train_df.groupBy("known_category").count()
    fallback_category = category_counts.agg(
        max_by("known_category", struct("count", "known_category"))
    ).scalar()

    listing_cols = ["id", "known_category", "held_out"]
    word = explode_outer("words").alias("word")
    word_votes = checkpointed(compute_word_votes(train_df))
    if fits_broadcast(word_votes):
        # Repartition before exploding, so that both aggregations below share a single shuffle.
        listing_votes = (
            titles.repartition("id")
            .select(*listing_cols, word)
            .join(broadcast(word_votes), "word", "left")
        )
    else:
        listing_votes = salted_join(
            titles.select(*listing_cols, word), word_votes, ["word"], "left"
        )
    return (
        listing_votes.groupBy(*listing_cols, "category")
        .agg(F.sum("weight").alias("votes"))
        .groupBy(listing_cols)
        .agg(max_by("category", struct("votes", "category")).alias("winner"))
        .select(
            *listing_cols,
            coalesce("winner", fallback_category).alias("suggested_category"),
        )
    )
