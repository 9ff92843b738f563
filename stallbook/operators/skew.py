"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stallbook.operators.keyed import fits_broadcast

# Minimum row count for a hot key. A single task can easily handle anything smaller.
HOT_KEY_ROWS = 10_000

# Buckets are assigned to tasks by hash, so several per task are needed to balance the load.
_PARTS_PER_TASK = 16

# Maps the hash of each key that is too large for one task to its number of salt buckets.
HotKeys = dict[int, int]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None, power: int = 1
) -> HotKeys:
    """Find hot keys with an exact count that shuffles only key hashes. Larger keys get more salt buckets.

    A key's cost is its row count raised to `power` (2 for a many-to-many join). A key is hot if it has at least
    `min_rows` rows and one bucket's share of the total cost, which bounds the result by the number of buckets.
    """
    min_rows = min_rows or HOT_KEY_ROWS
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_keys = (
        rows.groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .filter(col("count") >= min_rows)
    )
    cost = F.pow("count", power)
    num_buckets = num_partitions * _PARTS_PER_TASK
    # There are usually few enough large keys to salt them all without computing the total cost.
    if len(hot := large_keys.orderBy("hash").take(num_buckets + 1)) > num_buckets:
        hot = large_keys.filter(
            cost * num_buckets >= large_keys.agg(F.sum(cost)).scalar()
        ).collect()
    return {
        key: _PARTS_PER_TASK
        << math.ceil(math.log2(min(num_partitions, count / min_rows)))
        for key, count in hot
    }


def is_hot(keys: Sequence[str], hot: Iterable[int]) -> Column:
    """Return a predicate for rows whose key hash is in `hot`."""
    return xxhash64(*keys).isin(*hot)


def may_be_hot(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows with a hot key, with a few false positives from keys in the same hash bucket.

    This counts buckets instead of keys, so unlike `find_hot_keys` it shuffles very little. A bucket is hot if it has
    at least `HOT_KEY_ROWS` rows and twice the average, so the partition count bounds the number of hot buckets.
    """
    num_buckets = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _PARTS_PER_TASK
    )
    bucket = pmod(xxhash64(*keys), num_buckets)
    counts = rows.groupBy(bucket.alias("bucket")).count()
    avg_count = counts.agg(F.sum("count") / num_buckets).scalar()
    hot_buckets = counts.filter(
        col("count") >= greatest(2 * avg_count, lit(HOT_KEY_ROWS))
    ).collect()
    return bucket.isin([row["bucket"] for row in hot_buckets])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, keys, how)`, salting the hot keys of `rows` to spread them across tasks.

    `how` must be inner, left, left_semi or left_anti, and the join keys must have the same types on both sides.
    Only lookup rows with hot keys are replicated; without hot keys this is a regular join. Adaptive query execution
    cannot handle the skew when the lookup side is an aggregate, because it splits only freshly shuffled inputs.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    hashes_by_salt_count = {
        count: [key for key in hot if hot[key] == count]
        for count in sorted(set(hot.values()))
    }
    salt_count = coalesce(
        *[
            when(is_hot(keys, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ],
        lit(1),
    )
    # The salt is deterministic, so a retried task sends each row to the same partition. Including the partition
    # ID spreads out even exact duplicate rows.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), salt_count)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join `lookup` if its measured size fits, else use `salted_join`. Both inputs should be cheap to read."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)
