"""Apply a bulk action to all listings that match a filter, bypassing the edit log."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from stallbook.functions.times import format_utc_iso
from stallbook.listings.effects import EditEffects
from stallbook.listings.search import ListingFilter
from stallbook.operators.keyed import broadcast_if_small
from stallbook.schemas import DOUBLE, LISTING_EDITS, LISTINGS, LONG
from stallbook.sources.frames import create_single_row_df
from stallbook.sources.store import Store, WriteResult, rebalance_partitions

# Maps each action to the edit's struct column that holds its values.
BULK_ACTIONS = {"metrics": "metrics", "sold": "sale", "relist": None, "delete": None}


@dataclass(frozen=True)
class BulkAction:
    """An action from `BULK_ACTIONS` and its edit `values`, applied to listings that match the `wanted` filter."""

    name: str
    wanted: ListingFilter = ListingFilter()
    values: Mapping[str, object] = field(default_factory=dict)

    def edit_parts(self) -> dict[str, Column]:
        """Build the edit's struct column. Raise ValueError for an unknown action or field, or an invalid number."""
        if self.name not in BULK_ACTIONS:
            raise ValueError(
                f"The action must be one of {', '.join(BULK_ACTIONS)}, not {self.name!r}"
            )
        struct_name = BULK_ACTIONS[self.name]
        field_types = (
            {f.name: f.dataType for f in LISTING_EDITS.schema[struct_name].dataType}
            if struct_name
            else {}
        )
        if unknown_fields := set(self.values) - set(field_types):
            raise ValueError(
                f"The action {self.name} takes no {', '.join(sorted(unknown_fields))}"
            )
        parsers = {
            name: {DOUBLE: float, LONG: int}.get(data_type, str)
            for name, data_type in field_types.items()
        }
        parsed_values = {
            name: parsers[name](value)
            for name, value in self.values.items()
            if value is not None
        }
        fields = [
            lit(parsed_values.get(name)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ]
        return {struct_name: struct(*fields)} if struct_name else {}


def apply_to_selection(
    store: Store,
    action: BulkAction,
    ids: DataFrame | None = None,
    at: datetime | None = None,
) -> WriteResult:
    """Apply the same edit to every selected listing in one commit and return the affected listings.

    `at` is the edit timestamp and defaults to now. `ids` restricts the selection to the values in its `id` column.
    An invalid filter or value is rejected before anything is written.
    """
    predicate = action.wanted.condition(store.spark)
    effects = EditEffects([action.name])
    at = at or datetime.now(UTC)
    payload = action.edit_parts()
    edit = create_single_row_df(
        store.spark,
        LISTING_EDITS.schema,
        edit_id=0,
        edited_at=at,
        action=action.name,
        **payload,
    )
    with store.transaction() as transaction:
        selected = transaction.require(LISTINGS).filter(predicate)
        if ids is not None:
            selected = selected.join(
                broadcast_if_small(ids.select("id").distinct()), "id", "left_semi"
            )
        if action.name == "delete":
            return transaction.delete(LISTINGS, selected)
        edited = selected.withColumn(
            "edit", edit.agg(struct(*effects.aggregates())).scalar()
        ).select("*", "edit.*")
        edited = edited.withColumns(
            effects.results() | {"last_updated": format_utc_iso(lit(at))}
        )
        return transaction.merge(
            LISTINGS, rebalance_partitions(edited.select(LISTINGS.columns))
        )
