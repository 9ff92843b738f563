"""Correct and reprocess quarantined records without rereading their source files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    transform,
    when,
)

from stallbook.functions.numbers import parse_floored_integer
from stallbook.imports.job import QUARANTINE, find_insertable_records
from stallbook.imports.rows import (
    RECORD_ORDER,
    bad_count_positions,
    cast_records,
    with_positions,
    fill_missing_sku,
)
from stallbook.operators.ordering import number_rows
from stallbook.schemas import LISTING_VALUES, LISTINGS, Table, record
from stallbook.session import checkpointed
from stallbook.sources.store import Store, rebalance_partitions

CORRECTIONS = Table(
    "corrections", record(**QUARANTINE.types("file_hash", "row_no", "cells"))
)

# Maps the raw string of a non-integer count to a corrected string, or to null if it cannot be repaired.
Repair = Callable[[Column], Column]


def round_counts_down(cell: Column) -> Column:
    """Repair a count by flooring it (`1.5` becomes `1`). Return null for `inf` and values that overflow 64 bits."""
    return parse_floored_integer(cell).cast("string")


def release_records(
    store: Store,
    repair: Repair | None = None,
    corrections: DataFrame | None = None,
    table: Table = LISTINGS,
) -> DataFrame:
    """Reprocess the records quarantined for `table` with their original read options, and insert those now valid.

    `corrections` replace all cells of the matching records, then `repair` is applied to any remaining invalid counts.
    Return every record with its `outcome` (inserted, ignored or rejected), its `id` if inserted, and its values.
    Only rejected records stay in quarantine. Both tables are committed atomically, so reruns create no duplicates.
    """
    with store.transaction() as transaction:
        quarantine = transaction.read(QUARANTINE)
        matches_target = col("target").eqNullSafe(table.name)
        records = with_positions(
            _apply_corrections(quarantine.filter(matches_target), corrections)
        )
        if repair:
            records = _repair_bad_counts(records, repair)
        records = cast_records(
            number_rows(records, [*RECORD_ORDER, "file_hash"], "position"),
            col("lenient_money"),
        )
        required_cols = "position", *QUARANTINE.columns, *LISTING_VALUES, "rejected"
        records = checkpointed(fill_missing_sku(records).select(*required_cols))

        insert_positions = find_insertable_records(
            records, transaction.read(table)
        ).select("position")
        assigned_ids = number_rows(
            insert_positions, ["position"], "id", after=transaction.highest_id(table)
        )
        records = records.join(assigned_ids, "position", "left")
        if not records.filter(~col("rejected")).isEmpty() or corrections is not None:
            transaction.append(
                table,
                rebalance_partitions(
                    records.filter(isnotnull("id")).select(LISTINGS.columns)
                ),
            )
            remaining_quarantine = (
                records.filter("rejected")
                .select(QUARANTINE.columns)
                .union(quarantine.filter(~matches_target))
            )
            transaction.replace(QUARANTINE, rebalance_partitions(remaining_quarantine))
    outcome = (
        when(col("rejected"), "rejected")
        .when(isnull("id"), "ignored")
        .otherwise("inserted")
    )
    return records.select(
        "file_id", "row_no", outcome.alias("outcome"), *LISTINGS.columns
    )


def _apply_corrections(records: DataFrame, corrections: DataFrame | None) -> DataFrame:
    if corrections is None:
        return records
    join_keys = ["file_hash", "row_no"]
    corrections = corrections.select(
        *join_keys, col("cells").alias("corrected")
    ).distinct()
    if not corrections.groupBy(join_keys).count().filter("count > 1").isEmpty():
        raise ValueError("A record has two different corrections")
    return records.join(corrections, join_keys, "left").withColumn(
        "cells", coalesce("corrected", "cells")
    )


def _repair_bad_counts(records: DataFrame, repair: Repair) -> DataFrame:
    def repair_cell(cell: Column, index: Column) -> Column:
        return coalesce(when(array_contains("bad", index + 1), repair(cell)), cell)

    return records.withColumn("bad", bad_count_positions()).withColumn(
        "cells", transform("cells", repair_cell)
    )
