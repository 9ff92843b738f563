"""An interpolated modified Kneser-Ney n-gram model, estimated by Spark aggregations and joins.

The estimate follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998):
lower orders use continuation counts (the number of distinct preceding words), and each order has three discounts.

The model stores one weight per n-gram, such that the log probability of a text is the sum of the weights of its
known n-grams. An n-gram's weight is its log gain over the backoff estimate, plus its log backoff weight (the mass
reserved for unseen words when it is the context). Scoring is therefore a join and a sum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, get, least, lit, log, struct

from stallbook.llm.arrays import lengths_to_run_ids, concat_ranges
from stallbook.llm.corpus import text_or_empty
from stallbook.llm.lookups import WeightSums, finish_sums
from stallbook.llm.words import Words, chunk_batches, hash_ngrams
from stallbook.sources.staging import staged, temporary_tables

ORDER = 3

# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNey:
    """A trained model: `grams` (`key`, `frequency`, `weight`) and a constant per-token weight, in natural logs."""

    order: int
    grams: DataFrame
    token_weight: float


def train_kneser_ney(docs: DataFrame, order: int = ORDER) -> KneserNey:
    """Train on all texts, each split on ASCII whitespace with A-Z lowercased and an end-of-text token appended.

    Out-of-vocabulary words share one extra vocabulary entry. For an empty corpus, its probability is 1.
    """
    with temporary_tables(docs.sparkSession) as stage:
        partial_counts = _count_ngrams(
            docs.select(text_or_empty().alias("text")), order
        )
        ngrams = stage(
            partial_counts.groupBy("n", "key", "context", "suffix").agg(
                F.sum("frequency").alias("frequency")
            )
        )
        continuation_counts = (
            ngrams.filter("n > 1").groupBy(col("suffix").alias("key")).count()
        )
        counts = stage(
            ngrams.join(continuation_counts, "key", "left").withColumn(
                "count", coalesce("count", "frequency")
            )
        )

        counts_of_counts = np.zeros((order + 1, 6))
        for n, count, num_ngrams in (
            counts.groupBy("n", least("count", lit(5))).count().collect()
        ):
            counts_of_counts[n, count] = num_ngrams
        discounts = lit(
            [
                discount
                for row in counts_of_counts
                for discount in estimate_discounts(row[1:5])
            ]
        )
        counts = counts.withColumn(
            "discount", get(discounts, expr("int(3 * n + least(count, 3) - 1)"))
        )
        backoff_mass = (
            F.sum(col("discount").cast("decimal(18,15)")).cast("double")
            / F.sum("count")
        ).alias("left_over")
        context_aggs = (
            F.sum("count").alias("total"),
            F.sum("frequency").alias("frequency"),
            backoff_mass,
        )
        contexts = stage(counts.groupBy("n", "context").agg(*context_aggs))

        uniform_prob = 1 / float(counts_of_counts[1].sum() + 1)
        levels = []
        for n in range(1, order + 1):
            level = counts.filter(col("n") == n).join(
                contexts.drop("frequency"), ["n", "context"]
            )
            if levels:
                level = level.join(
                    levels[-1].selectExpr("key AS suffix", "probability AS lower"),
                    "suffix",
                )
            backoff_prob = col("left_over") * (col("lower") if levels else uniform_prob)
            probability = (col("count") - col("discount")) / col("total") + backoff_prob
            log_gain = log(probability / backoff_prob).alias("weight")
            level = level.select(
                "key", "frequency", log_gain, probability.alias("probability")
            )
            levels.append(stage(level) if n < order else level)

        backoffs = contexts.select(
            "n", "context", "frequency", log("left_over").alias("weight")
        )
        weight_terms = [
            *(level.drop("probability") for level in levels),
            backoffs.filter("n > 1").drop("n"),
        ]
        weight_aggs = F.max("frequency").alias("frequency"), F.sum("weight").alias(
            "weight"
        )
        weights = staged(
            reduce(DataFrame.union, weight_terms).groupBy("key").agg(*weight_aggs)
        )
        unigram_backoff = sum(row.weight for row in backoffs.filter("n = 1").collect())
    return KneserNey(order, weights, unigram_backoff + float(np.log(uniform_prob)))


def estimate_discounts(counts_of_counts: Sequence[float]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    if min(counts_of_counts) == 0:
        return list(_DEFAULT_DISCOUNTS)
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        float(k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1])
        for k in (1, 2, 3)
    ]
    return [
        discount if discount > 0 else default
        for discount, default in zip(estimates, _DEFAULT_DISCOUNTS)
    ]


def with_perplexity(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Replace the `text` column with `n_tokens` and `perplexity`."""
    weight_sums = WeightSums(model.grams, ["weight"])
    order = model.order

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words.of(chunk["text"])
            tokens, offsets = words.padded(order, 1)
            # Include the n-grams that end just before the first word, since they are its contexts.
            end_positions = concat_ranges(offsets[:-1] + order - 1, words.counts + 2)
            keys = np.column_stack(
                [hash_ngrams(tokens, n)[end_positions] for n in range(1, order + 1)]
            ).ravel()
            partial_sums = weight_sums.begin(
                keys, lengths_to_run_ids(order * (words.counts + 2)), len(chunk)
            )
            yield pa.record_batch(
                {"carried": chunk["carried"], "n_tokens": words.counts + 1}
                | partial_sums
            )

    passthrough_schema = docs.drop("text").schema
    packed = docs.select(struct(*passthrough_schema.names).alias("carried"), "text")
    partial_sums = packed.mapInArrow(
        score_batches,
        f"carried {passthrough_schema.simpleString()}, n_tokens bigint, {weight_sums.schema}",
    )
    perplexity = exp(-col("weight") / col("n_tokens") - model.token_weight)
    return finish_sums(weight_sums, partial_sums, model.grams).select(
        "carried.*", "n_tokens", perplexity.alias("perplexity")
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per chunk, with hashes of their `context` (last word dropped) and `suffix` (first word dropped)."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words.of(chunk["text"])
            tokens, offsets = words.padded(order, 1)
            end_positions = concat_ranges(offsets[:-1] + order, words.counts + 1)
            hashes = [hash_ngrams(tokens, n).view(np.int64) for n in range(order + 1)]
            for n in range(1, order + 1):
                keys, first_indices, frequency = np.unique(
                    hashes[n][end_positions], return_index=True, return_counts=True
                )
                lower_order_keys = {
                    "context": hashes[n - 1][end_positions[first_indices] - 1],
                    "suffix": hashes[n - 1][end_positions[first_indices]],
                }
                yield pa.record_batch(
                    {"n": np.full(len(keys), n), "key": keys, "frequency": frequency}
                    | lower_order_keys
                )

    return texts.mapInArrow(
        emit_counts,
        "n bigint, key bigint, frequency bigint, context bigint, suffix bigint",
    )
