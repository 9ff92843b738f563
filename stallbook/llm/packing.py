"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, which plans how many sequences use each layout (see `patterns`).
Spark then assigns row numbers in order of length, and a piece's row number alone determines its sequence and offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from stallbook.llm.arrays import lengths_to_offsets
from stallbook.llm.corpus import row_struct
from stallbook.llm.patterns import plan_sequences
from stallbook.operators.keyed import broadcast_if_small
from stallbook.operators.ordering import number_rows
from stallbook.sources.staging import staged


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and `length` (1 to `max_tokens`) columns. Other columns are preserved, except
    that existing `sequence_id` and `offset` columns are overwritten. Pieces of equal length are assigned in order of
    `doc_id` and `piece`, nulls first, and duplicates each get their own slot. Empty input produces no sequences.
    """
    with_row_ids = pieces.select(
        "length",
        "doc_id",
        "piece",
        monotonically_increasing_id().alias("name"),
        row_struct(pieces),
    )
    staged_pieces = staged(with_row_ids)
    histogram = np.zeros(max_tokens + 1, np.int64)
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    for length, count in staged_pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"Every piece must have from 1 to {max_tokens} tokens")
        histogram[length] = count
    numbered = number_rows(
        staged_pieces.drop("row"),
        ["length", "doc_id", "piece", "name"],
        "number",
        after=-1,
    )
    broadcast_runs = pieces.sparkSession.sparkContext.broadcast(
        _build_layout_runs(histogram)
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        lengths, first_sequence_ids, offsets, pieces_per_sequence, sequence_counts = (
            broadcast_runs.value
        )
        run_starts = lengths_to_offsets(pieces_per_sequence * sequence_counts)
        run = np.searchsorted(run_starts, row_numbers.to_numpy(), "right") - 1
        sequence_index, slot = np.divmod(
            row_numbers.to_numpy() - run_starts[run], pieces_per_sequence[run]
        )
        columns = {
            "sequence_id": first_sequence_ids[run] + sequence_index,
            "offset": offsets[run] + slot * lengths[run],
        }
        return pa.record_batch(columns).to_struct_array()

    row_number_lookup = broadcast_if_small(numbered.select("name", "number"))
    assigned = staged_pieces.join(row_number_lookup, "name").withColumn(
        "place", assign_slots("number")
    )
    row = (
        col("row")
        .withField("sequence_id", col("place.sequence_id"))
        .withField("offset", col("place.offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece `ids` per `sequence_id`, keeping their `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_layout_runs(histogram: np.ndarray) -> np.ndarray:
    """Build a lookup table with one run for each length in each layout, sorted by length.

    The five rows hold the piece length, first sequence ID, offset, pieces per sequence and number of sequences.
    """
    runs, first_sequence_id = [], 0
    for layout, num_sequences in sorted(plan_sequences(histogram).items()):
        offset = 0
        for length, num_pieces in layout:
            runs.append((length, first_sequence_id, offset, num_pieces, num_sequences))
            offset += length * num_pieces
        first_sequence_id += num_sequences
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T
