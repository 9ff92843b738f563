"""Shared model helpers: the holdout split, and text and numeric features for listings."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    log1p,
    when,
)

from stallbook.functions.numbers import is_finite
from stallbook.functions.text import folded, words

# One in this many labelled rows is held out of training for evaluation, and scored like any other row.
HOLD_OUT_EVERY = 5

# Feature hashing dimension. It bounds the size of a linear model without dropping any terms.
NUM_TERM_FEATURES = 2**18
_STEPS_PER_LOG = 4


def is_held_out(has_label: Column) -> Column:
    """Return whether a row is labelled and held out of training; never null."""
    return coalesce(has_label & (col("id") % HOLD_OUT_EVERY == 0), lit(False))


def safe_log1p(number: str) -> Column:
    """Return ln(1 + x), or 0 for null, negative and non-finite values."""
    return when(is_finite(number) & (col(number) > 0), log1p(number)).otherwise(0.0)


def terms() -> Column:
    """Return the title's words plus one term each for the category and the condition."""
    categorical_terms = [
        concat_ws("=", lit(name), coalesce(folded(name), lit("")))
        for name in ("category", "condition")
    ]
    return concat(words("title"), array(*categorical_terms))


def size_terms(number: str) -> Column:
    """Encode a number as a term repeated in proportion to its `safe_log1p`, so one hashed vector holds all features."""
    return array_repeat(
        lit(f"#{number}"), F.round(_STEPS_PER_LOG * safe_log1p(number)).cast("int")
    )


def build_term_hasher(output_col: str) -> HashingTF:
    """Build a transformer that vectorizes `terms`. It needs no vocabulary, so nothing is collected to the driver."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=NUM_TERM_FEATURES
    )
