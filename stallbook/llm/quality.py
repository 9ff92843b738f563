"""Quality filtering based on heuristic counts and a likelihood ratio between trusted text and the full corpus.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on the trusted documents
and another on all documents (Xie et al., "Data selection for language models via importance resampling", 2023). A
document's score is the mean log ratio of the two over its features: near zero for typical text, and strongly negative
for text whose features are rare in trusted documents. Scoring uses only built-in functions and shuffles no text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stallbook.functions.once import bind, with_columns_no_pushdown
from stallbook.llm.corpus import select_id_and_text, row_struct, with_trust

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Runs of ASCII punctuation are separate tokens and case is preserved: both are strong signals of low-quality text.
_TOKEN = r"[^\x00-/:-@\[-`{-\x7F]+|[!-/:-@\[-`{-~]+"
_WINDOW = 3
# Fixed-point scale: weights are stored as integers so that their sums are exact.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model parameters for the quality filter.

    A document passes if it has at least `min_words` words, at most `max_repeat_percent` percent of them are repeated,
    and it scores at least `min_score`.

    `smoothing` is the average pseudocount per bucket added to the trusted counts, distributed according to corpus
    frequency. It shrinks the weights of rare buckets towards zero.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2
    buckets: int = 1 << 14
    smoothing: float = 4.0


def classify_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, heuristic counts, `base_failed` (based on the counts only), `kept` and `score` for each row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words covered by a repeated trigram). `trusted_ids` holds the trusted `doc_id`s.

    Null or empty text gets counts and a score of 0, and fails. Duplicate rows are each counted and classified, rows
    with a null id are untrusted, and a score equal to `min_score` passes. Without trusted text, all scores are 0.
    """
    return _with_quality_metrics(
        select_id_and_text(docs),
        compute_bucket_weights(docs, trusted_ids, rules),
        rules,
    )


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_by_quality`, preserving all columns."""
    classified_df = _with_quality_metrics(
        select_id_and_text(docs, row_struct(docs)),
        compute_bucket_weights(docs, trusted_ids, rules),
        rules,
    )
    return classified_df.filter("kept").select("row.*")


def compute_bucket_weights(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> list[float]:
    """Compute each bucket's log probability ratio of trusted text to the full corpus, in a single scan."""
    tokens_df = with_trust(select_id_and_text(docs), trusted_ids).select(
        "trusted", _extract_matches(_TOKEN).alias("token")
    )
    bigrams_df = tokens_df.select(
        "trusted", inline(arrays_zip("token", _next_tokens(col("token")).alias("next")))
    )
    buckets = explode(array(*_feature_buckets(col("token"), col("next"), rules))).alias(
        "bucket"
    )
    counts = (
        bigrams_df.select("trusted", buckets)
        .groupBy("bucket")
        .agg(F.count("*"), count_if("trusted"))
        .collect()
    )

    corpus_total, trusted_total = (
        sum(row[column] for row in counts) for column in (1, 2)
    )
    pseudocount = rules.smoothing * rules.buckets
    weights = [0.0] * rules.buckets
    for bucket, corpus_count, trusted_count in counts:
        weights[bucket] = math.log(
            (trusted_count * corpus_total / corpus_count + pseudocount)
            / (trusted_total + pseudocount)
        )
    return weights


def _with_quality_metrics(
    df: DataFrame, weights: list[float], rules: QualityRules
) -> DataFrame:
    metrics = {
        "counts": bind(_extract_matches(_WORD), _counts),
        "score": _score(weights, rules),
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("score") >= rules.min_score)
    flag_cols = base_failed.alias("base_failed"), passed.alias("kept")
    return with_columns_no_pushdown(df, metrics).select(
        *passthrough_cols, "counts.*", *flag_cols, "score"
    )


def _score(weights: list[float], rules: QualityRules) -> Column:
    # A single string is much faster to send to the JVM than a list of literals; it is constant-folded into an array.
    weight_lookup = split(
        lit(",".join(str(round(weight * _UNITS_PER_NAT)) for weight in weights)), ","
    ).cast("array<int>")

    def get_token_weight(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _feature_buckets(token, next_token, rules)
        return get(weight_lookup, unigram_bucket) + get(weight_lookup, bigram_bucket)

    def compute_mean_weight(tokens: Column) -> Column:
        total = _array_sum(zip_with(tokens, _next_tokens(tokens), get_token_weight))
        return total / (2.0 * _UNITS_PER_NAT * greatest(size(tokens), lit(1)))

    return bind(_extract_matches(_TOKEN), compute_mean_weight)


def _feature_buckets(
    token: Column, next_token: Column, rules: QualityRules
) -> tuple[Column, Column]:
    return pmod(F.hash(token), rules.buckets), pmod(
        F.hash(token, next_token, lit(2)), rules.buckets
    )


def _counts(words: Column) -> Column:
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": bind(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(size(words) > _WINDOW, _repeated_words(words)).otherwise(
            0
        ),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find the few candidates, then by text to rule out collisions."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(words, start),
            *(get(words, start + offset) for offset in range(1, _WINDOW)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def get_text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW))
            )
        )

    hashed_ngrams = transform(
        sequence(lit(0), size(words) - _WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(
        hashed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, get_text_and_start), lambda ngram: ngram["text"]
    )
    return bind(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return bind(sort_array(items), filter_duplicates)


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
