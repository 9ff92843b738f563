"""A quality classifier that rejects documents with unusually high perplexity under a model of trusted text.

Trusted texts are split by hash into training and held-out halves. A Kneser-Ney model is fitted on the training half,
and each language's threshold is a quantile of its held-out perplexities. The fewer held-out documents a language has,
the more its threshold shrinks towards a robust prior based on all languages and its own median.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.corpus import bounded_sample, select_id_and_text, with_trust
from stallbook.llm.kneser_ney import ORDER, train_kneser_ney, with_perplexity
from stallbook.operators.skew import lookup_join
from stallbook.sources.staging import staged

# Log-perplexity bins per nat. Quantiles are exact at this resolution, and binning bounds each language's histogram size.
_STEPS_PER_NAT = 200
# Outlier cutoff in median absolute deviations, equal to a modified z-score of 3.5 (Iglewicz and Hoaglin, 1993).
_OUTLIER_DEVIATIONS = 3.5 / 0.6745


@dataclass(frozen=True)
class PerplexityRules:
    """Training and threshold settings for the perplexity classifier.

    The model is trained on a sample of trusted text capped at `max_training_documents` and `max_training_bytes`.
    A language's threshold is the weighted mean of the `quantile` of its held-out trusted documents (weighted by their
    count) and a prior threshold (weighted by `prior_documents`).
    """

    order: int = ORDER
    max_training_documents: int = 10_000
    max_training_bytes: int = 8 << 20
    quantile: float = 0.99
    prior_documents: int = 10


def classify_by_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, rules: PerplexityRules = PerplexityRules()
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, the language's `max_perplexity` and `kept` for each row.

    `trusted_ids` lists the trusted `doc_id`s. A null `lang` is treated as a separate language. Documents exactly at
    the threshold are kept, while null texts and texts with no words are always rejected. Duplicate rows are counted
    separately, and rows with a null ID are untrusted. If there is no trusted text, every perplexity is 1 and every
    document with at least one word is kept.
    """
    docs = with_trust(
        select_id_and_text(docs, col("lang").cast("string").alias("lang")), trusted_ids
    )
    is_held_out = pmod(xxhash64("text"), 2) == 1
    training_texts = docs.filter(col("trusted") & ~is_held_out).select("text")
    sample = bounded_sample(
        training_texts, rules.max_training_documents, rules.max_training_bytes
    )
    model = train_kneser_ney(sample, rules.order)

    docs_with_split = docs.select(
        "doc_id", "lang", "trusted", is_held_out.alias("held_out"), "text"
    )
    score_bin = ceil(log("perplexity") * _STEPS_PER_NAT)
    scored = staged(with_perplexity(docs_with_split, model)).withColumns(
        {"language": struct("lang"), "step": score_bin}
    )
    return lookup_join(
        scored, staged(_compute_language_thresholds(scored, rules)), ["language"]
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        exp(col("limit") / _STEPS_PER_NAT).alias("max_perplexity"),
        ((col("step") <= col("limit")) & (col("n_tokens") > 1)).alias("kept"),
    )


def _compute_language_thresholds(
    scored: DataFrame, rules: PerplexityRules
) -> DataFrame:
    """Compute each language's threshold (`limit`) as a log-perplexity bin.

    The prior is the median of three estimates, since each is unreliable alone: the quantile of trusted documents
    pooled across languages; the language's trusted median plus the pooled margin of trusted documents above their
    language medians; and the outlier cutoff for the language's unseen documents. For a language with no trusted
    documents, only the outlier cutoff applies.
    """
    has_words = col("n_tokens") > 1
    is_calibration = has_words & col("trusted") & col("held_out")
    is_unseen = has_words & (~col("trusted") | col("held_out"))
    histogram = scored.groupBy("language", "step").agg(
        count_if(is_calibration).alias("good"), count_if(is_unseen).alias("unseen")
    )
    language_window = Window.partitionBy("language")
    score_bin = col("step")
    medians = {
        f"{name}_median": percentile(score_bin, 0.5, col(name)).over(language_window)
        for name in ("good", "unseen")
    }
    cdf = try_divide(
        F.sum("good").over(language_window.orderBy("step")),
        F.sum("good").over(language_window),
    )
    histogram = staged(histogram.withColumns(medians | {"share": cdf}))

    def trusted_quantile(value: Column) -> Column:
        return zeroifnull(percentile(value, rules.quantile, col("good")))

    pooled_quantile, margin = map(
        lit,
        histogram.agg(
            *map(trusted_quantile, [score_bin, score_bin - col("good_median")])
        ).first(),
    )
    median_abs_deviation = percentile(
        F.abs(score_bin - col("unseen_median")), 0.5, col("unseen")
    )
    outlier_cutoff = F.max("unseen_median") + greatest(
        margin, _OUTLIER_DEVIATIONS * median_abs_deviation
    )
    language_stats = histogram.groupBy("language").agg(
        F.sum("good").alias("documents"),
        F.min(when(col("share") >= rules.quantile, score_bin)).alias("own"),
        (F.max("good_median") + margin).alias("usual"),
        coalesce(outlier_cutoff, F.max(score_bin)).alias("outlying"),
    )
    prior = sort_array(
        array(pooled_quantile, coalesce("usual", "outlying"), "outlying")
    )[1]
    weight = zeroifnull(
        try_divide("documents", col("documents") + rules.prior_documents)
    )
    # Average raw perplexities: in log space, one near-duplicate of a training text would pull the mean far down.
    mean = weight * exp(zeroifnull("own") / _STEPS_PER_NAT) + (1 - weight) * exp(
        prior / _STEPS_PER_NAT
    )
    return language_stats.select(
        "language", F.round(log(mean) * _STEPS_PER_NAT).alias("limit")
    )
