"""Join every word or n-gram of a corpus to a lookup table of any size, without shuffling most of them.

Keys are 64-bit hashes. Two size-bounded broadcasts reduce the shuffle: the table's most frequent keys are looked
up map-side, so no hot key reaches the join, and a Bloom filter drops keys that are not in the table.
Neither optimisation affects the result.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from stallbook.llm.arrays import group_into_lists
from stallbook.sources.staging import staged

MAX_FREQUENT_KEYS = 1 << 19

_FILTER_WORD_BITS = 20
_FILTER_SHIFTS = (0, 6, 12)


class KeyBloomFilter:
    """An 8 MB Bloom filter over the `key` column. Its false positive rate grows with the number of keys."""

    def __init__(self, keys: DataFrame):
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _FILTER_SHIFTS
            )
        )
        word_index = shiftrightunsigned("key", 64 - _FILTER_WORD_BITS).alias("word")
        nonzero_words = (
            keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
        )
        words = np.zeros(1 << _FILTER_WORD_BITS, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        words = self._words.value.take(
            (keys >> (64 - _FILTER_WORD_BITS)).view(np.int64)
        )
        present = np.ones(len(keys), np.uint64)
        for shift in _FILTER_SHIFTS:
            present &= words >> ((keys >> shift) & 63)
        return np.flatnonzero(present.astype(bool))


class WeightSums:
    """Sums the lookup table weights of each document's keys.

    Tasks call `begin` and emit its partial sums as columns; `finish_sums` then joins the unresolved keys.
    """

    def __init__(self, table: DataFrame, weights: Sequence[str]):
        """`table` has a unique `key`, a positive `frequency` and the `weights` columns. It should be cheap to read."""
        self.weights = list(weights)
        self.frequent_from = frequency_cutoff(table, MAX_FREQUENT_KEYS)
        frequent_rows = (
            table.where(col("frequency") >= self.frequent_from)
            .select("key", *weights)
            .toArrow()
        )
        keys, *values = (column.to_numpy() for column in frequent_rows.columns)
        self._frequent = table.sparkSession.sparkContext.broadcast(
            (pd.Index(keys), values)
        )
        self._known = KeyBloomFilter(table)

    @property
    def schema(self) -> str:
        """The DDL schema of the columns returned by `begin`."""
        return ", ".join(
            [*(f"{name} double" for name in self.weights), "open_keys array<bigint>"]
        )

    def begin(
        self, keys: np.ndarray, owners: np.ndarray, num_docs: int
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return each document's partial sums over frequent keys, and a list of its unresolved keys.

        `owners` holds the document index of each key and must be sorted.
        """
        candidate_indices = self._known.passing(keys)
        keys, owners = keys[candidate_indices].view(np.int64), owners[candidate_indices]
        index, values = self._frequent.value
        positions = index.get_indexer(keys)
        is_frequent = positions >= 0
        sums = [
            np.bincount(
                owners[is_frequent], column[positions[is_frequent]], num_docs
            ).astype(float)
            for column in values
        ]
        return dict(zip(self.weights, sums)) | {
            "open_keys": group_into_lists(
                keys[~is_frequent], owners[~is_frequent], num_docs
            )
        }


def finish_sums(
    weight_sums: WeightSums, partial_sums: DataFrame, table: DataFrame
) -> DataFrame:
    """Complete `partial_sums` by joining its unresolved keys to the rest of `table`, partitioned by key."""
    rows = staged(partial_sums.withColumn("row", monotonically_increasing_id()))
    rare_weights = table.where(col("frequency") < weight_sums.frequent_from)
    matches = rows.select("row", explode("open_keys").alias("key")).join(
        rare_weights, "key"
    )
    # Decimal sums are order-independent, so identical texts get identical results.
    weight_aggs = [
        F.sum(col(name).cast("decimal(18,12)")).cast("double").alias(name)
        for name in weight_sums.weights
    ]
    rare_sums = matches.groupBy("row").agg(struct(*weight_aggs).alias("rest"))
    totals = {
        name: col(name) + zeroifnull(col("rest")[name]) for name in weight_sums.weights
    }
    return (
        rows.drop("open_keys")
        .join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rest")
    )


def frequency_cutoff(table: DataFrame, max_keys: int) -> int:
    """Return the smallest power of two such that at most `max_keys` rows have a `frequency` at or above it."""
    cumulative_count = 0
    for bit_length, count in sorted(
        table.groupBy(length(F.bin("frequency"))).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > max_keys:
            return 1 << bit_length
    return 1
