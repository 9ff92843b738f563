"""An exact Jaccard set-similarity self-join that avoids all-pairs comparison.

Two small similar sets become equal after dropping up to two members each. They are joined on the hash of that
common subset and the number each dropped, so every match is a true pair, however frequent their members are.
Large sets have too many such subsets. They are hashed into enough parts that two similar sets differ by at
most one member in some part (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006), which
stays selective for a small vocabulary. The join key combines such a part with the rarest shared member
(prefix filtering), which stays selective when most members are boilerplate.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stallbook.functions.once import with_columns_no_pushdown
from stallbook.operators.skew import find_hot_keys, salted_join
from stallbook.session import checkpointed

# A set is considered small if a similar set can be missing at most this many of its members.
_MAX_DROPPED = 2
# Larger part counts are rounded up to a power of two, so a very large set is partitioned in only a few ways.
_EXACT_PARTS = 8
# The cost of a many-to-many join grows with the product of both sides, so use a lower hot key threshold.
HOT_MEETING_ROWS = 1_000


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (`id_a` < `id_b`, `similarity`) of sets with a Jaccard similarity of at least `threshold`.

    `sets` has an `id` column and a `members` array without duplicates. Sets must be distinct and non-empty.
    The input is scanned several times, so it should be cheap to read.
    """
    if not Fraction(1, 4) < threshold < 1:
        raise ValueError(
            "The threshold must lie between 1/4 and 1, so that large similar sets share two members"
        )
    min_large_size = math.ceil((_MAX_DROPPED + 1) / (1 - threshold))
    size = F.size("members")
    small_pairs = _find_subset_candidates(sets.filter(size < min_large_size), threshold)
    large_pairs = _find_part_candidates(
        sets.filter(size >= math.ceil(threshold * min_large_size)),
        threshold,
        min_large_size,
    )
    ids = least("id", "other").alias("id_a"), greatest("id", "other").alias("id_b")
    candidates = checkpointed(
        small_pairs.union(large_pairs)
        .filter(col("id") != col("other"))
        .select(*ids)
        .distinct()
    )

    pairs = candidates
    for side in "ab":
        join_key = [f"id_{side}"]
        pairs = salted_join(
            pairs,
            sets.toDF(*join_key, f"members_{side}"),
            join_key,
            hot=find_hot_keys(candidates, join_key),
        )
    overlap = F.size(array_intersect("members_a", "members_b"))
    union_size = F.size("members_a") + F.size("members_b") - overlap
    return pairs.filter(_meets_threshold(overlap, union_size, threshold)).select(
        "id_a", "id_b", (overlap / union_size).alias("similarity")
    )


def _meets_threshold(part: Column, whole: Column, share: Fraction) -> Column:
    return (
        part.cast("bigint") * share.denominator
        >= whole.cast("bigint") * share.numerator
    )


def _join_candidates(
    larger: DataFrame, smaller: DataFrame, keys: list[str]
) -> DataFrame:
    return salted_join(
        larger,
        smaller,
        keys,
        hot=find_hot_keys(larger, keys, HOT_MEETING_ROWS, power=2),
    )


def _find_subset_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    hashed = sets.select(
        "id", transform("members", lambda member: xxhash64(member)).alias("hashes")
    )
    hashed = hashed.withColumn(
        "whole", aggregate("hashes", lit(0).cast("bigint"), _xor)
    )
    hashes = col("hashes")
    set_hash = col("whole")
    size = F.size("hashes")

    def hash_without_pairs(first: Column, index: Column) -> Column:
        return transform(
            F.slice(hashes, 1, index),
            lambda second: _xor(_xor(set_hash, first), second),
        )

    # A set's hash is the XOR of its member hashes, so dropping a member takes one more XOR.
    subset_hashes = (
        array(set_hash),
        transform(hashes, lambda dropped: _xor(set_hash, dropped)),
        flatten(transform(hashes, hash_without_pairs)),
    )
    # Each match pattern is the number of members dropped from the larger set and from the smaller set.
    match_patterns = [
        (larger_drops, smaller_drops)
        for larger_drops in range(1, _MAX_DROPPED + 1)
        for smaller_drops in range(larger_drops + 1)
    ]

    def build_signatures(side: int) -> DataFrame:
        signatures = []
        for pattern_id, drop_counts in enumerate(match_patterns):
            overlap = size - drop_counts[side]
            eligible_subsets = when(
                _meets_threshold(overlap, overlap + sum(drop_counts), threshold),
                subset_hashes[drop_counts[side]],
            )
            signatures.append(
                struct(lit(pattern_id).alias("way"), eligible_subsets.alias("subsets"))
            )
        by_pattern = hashed.select("id", inline(array(*signatures)))
        return by_pattern.select("id", explode("subsets").alias("subset"), "way")

    smaller = build_signatures(1).withColumnRenamed("id", "other")
    return _join_candidates(build_signatures(0), smaller, ["subset", "way"]).select(
        "id", "other"
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _find_part_candidates(
    sets: DataFrame, threshold: Fraction, min_large_size: int
) -> DataFrame:
    members = sets.select("id", explode("members").alias("member")).withColumn(
        "member", xxhash64("member")
    )
    with_counts = salted_join(members, members.groupBy("member").count(), ["member"])
    rarest_first = sort_array(collect_list(struct("count", "member")))["member"].alias(
        "hashes"
    )
    # Each member flips one bit, so the Hamming distance of two sketches is at most the number of differing members.
    sketch = bit_xor(expr("shiftleft(1L, int(shiftrightunsigned(member, 58)))")).alias(
        "sketch"
    )
    singleton_count = count_if(col("count") == 1).alias("lone")
    ranked = checkpointed(
        with_counts.groupBy("id").agg(
            rarest_first, sketch, count("*").alias("size"), singleton_count
        )
    )
    size = col("size")
    other_size = col("other_size")

    def get_num_parts(larger_size: Column) -> Column:
        min_parts = floor(_max_differences(2 * larger_size, threshold) / 2) + 1
        return (
            when(min_parts <= _EXACT_PARTS, min_parts)
            .otherwise(F.pow(2, ceil(log2(min_parts))))
            .cast("int")
        )

    larger = ranked.filter(size >= min_large_size).withColumn(
        "parts", get_num_parts(size)
    )
    max_match_size = floor(size * threshold.denominator / threshold.numerator)
    match_sizes = sequence(greatest(size, lit(min_large_size)), max_match_size)
    smaller = ranked.withColumn(
        "parts", explode(array_distinct(transform(match_sizes, get_num_parts)))
    )
    # The smaller set must share a larger fraction of its members, so a shorter prefix is enough on its side.
    smaller = _build_part_signatures(
        smaller, 2 * threshold / (1 + threshold), drops_in=1
    )
    smaller = smaller.toDF("signature", "other", "other_size", "other_sketch")
    candidates = _join_candidates(
        _build_part_signatures(larger, threshold, drops_in=0), smaller, ["signature"]
    )
    hamming_distance = bit_count(_xor(col("sketch"), col("other_sketch")))
    may_be_similar = (size >= other_size) & (
        hamming_distance <= _max_differences(size + other_size, threshold)
    )
    return candidates.filter(may_be_similar).select("id", "other")


def _max_differences(combined_size: Column, threshold: Fraction) -> Column:
    max_ratio = (1 - threshold) / (1 + threshold)
    return floor(combined_size * max_ratio.numerator / max_ratio.denominator)


def _build_part_signatures(
    sets: DataFrame, shared: Fraction, drops_in: int
) -> DataFrame:
    """Hash each part, complete or minus one member, with each member that could be the rarest shared one.

    There are two match patterns. A complete part is emitted for both, and its subsets only for pattern `drops_in`.
    """
    part_members = F.filter(
        "hashes", lambda member: pmod(member, "parts") == col("part")
    )
    parts = sets.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    parts = with_columns_no_pushdown(
        parts,
        {
            "inside": part_members,
            "whole": aggregate(part_members, lit(0).cast("bigint"), _xor),
        },
    )
    part_hashes = array(*[xxhash64("whole", lit(pattern_id)) for pattern_id in (0, 1)])
    subset_hashes = transform(
        "inside", lambda dropped: xxhash64(_xor(col("whole"), dropped), lit(drops_in))
    )
    size = col("size")
    prefix = F.filter(
        "hashes",
        lambda member, rank: (rank >= col("lone"))
        & _meets_threshold(size - rank, size, shared),
    )
    exploded = parts.withColumn("rarest", explode(prefix)).withColumn(
        "subset", explode(concat(part_hashes, subset_hashes))
    )
    return exploded.select(
        xxhash64("parts", "part", "subset", "rarest").alias("signature"),
        "id",
        "size",
        "sketch",
    )
