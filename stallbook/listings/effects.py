"""Express the effects of edits on a listing as aggregations over any number of edits.

Replaying the log sequentially would make a single task process a heavily edited listing's entire history.
Since edits only overwrite or increment columns, a column's final value is its last overwrite (or its stored
value) plus any later increments. Spark can partially aggregate both parts before the shuffle.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    nullifzero,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.text import blank_to_null
from stallbook.functions.times import to_utc_date
from stallbook.schemas import (
    COST_FIELDS,
    FORM_FIELDS,
    INTEREST_FIELDS,
    LISTING_VALUES,
    LISTINGS,
    SALE_FIELDS,
    TEXT,
)

ACTIONS = ("add", "edit", "metrics", "sold", "relist", "delete")
EDIT_ORDER = ("edited_at", "edit_id")


@cache
def cleaned_form() -> dict[str, Column]:
    """Normalize form fields for storage: empty strings and zero prices become null, and a missing cost becomes 0."""
    fields = {name: col(f"form.{name}") for name in FORM_FIELDS}
    text_fields = {
        name: blank_to_null(fields[name])
        for name, data_type in LISTINGS.types(*fields).items()
        if data_type == TEXT
    }
    price_fields = {
        name: nullifzero(fields[name]) for name in ("list_price", "bin_price")
    }
    return (
        fields
        | text_fields
        | price_fields
        | {"cost_of_goods": zeroifnull(fields["cost_of_goods"])}
    )


@dataclass(frozen=True, eq=False)
class _Overwrite:
    """Columns that an action overwrites together when `only_if` is true."""

    action: str
    values: dict[str, Column]
    only_if: Column | bool = True

    @cached_property
    def applies(self) -> Column:
        return (col("action") == self.action) & self.only_if


@cache
def _build_overwrites() -> list[_Overwrite]:
    sale = {name: col(f"sale.{name}") for name in SALE_FIELDS}
    sale |= {name: blank_to_null(sale[name]) for name in ("buyer_username", "order_id")}
    costs = {name: col(f"metrics.{name}") for name in COST_FIELDS}
    return [
        _Overwrite("edit", cleaned_form()),
        _Overwrite("sold", {"status": lit("sold"), **sale}),
        _Overwrite(
            "relist",
            {
                "status": lit("listed"),
                "list_date": to_utc_date("edited_at").cast("string"),
            },
        ),
        *[
            _Overwrite("metrics", {name: amount}, only_if=amount != 0)
            for name, amount in costs.items()
        ],
    ]


@cache
def _additions() -> dict[str, tuple[str, Column]]:
    return {
        **{
            name: ("metrics", zeroifnull(f"metrics.{name}")) for name in INTEREST_FIELDS
        },
        # Add zero so that any metrics update converts a null cost to 0.
        **{name: ("metrics", lit(0.0)) for name in COST_FIELDS},
        "relist_count": ("relist", lit(1)),
    }


class EditEffects:
    """Build expressions that apply edits with the given `actions` to the given listing `columns`.

    Aggregate a listing's edits with `aggregates`, join the result to the listing, and select `results`.
    """

    def __init__(
        self,
        actions: Collection[str] = ACTIONS,
        columns: Iterable[str] = LISTING_VALUES,
    ):
        overwrites = [
            overwrite
            for overwrite in _build_overwrites()
            if overwrite.action in actions
        ]
        increments = _additions()
        # Columns with the same overwrite rules share one aggregate.
        self._groups: dict[tuple[_Overwrite, ...], list[str]] = {}
        self._additions: dict[str, tuple[str, Column]] = {}
        for name in columns:
            if rules := tuple(
                overwrite for overwrite in overwrites if name in overwrite.values
            ):
                self._groups.setdefault(rules, []).append(name)
            if name in increments and increments[name][0] in actions:
                self._additions[name] = increments[name]

    def aggregates(self, after_last_form: Column | bool = True) -> list[Column]:
        """Return aggregates for `is_deleted`, the latest overwrites and increments not superseded by a later form."""
        agg_exprs = [bool_or(col("action") == "delete").alias("is_deleted")]
        for rules, names in self._groups.items():
            new_values = coalesce(
                *[
                    when(
                        rule.applies,
                        struct(*[rule.values[name].alias(name) for name in names]),
                    )
                    for rule in rules
                ]
            )
            sort_key = coalesce(
                *[when(rule.applies, struct(*EDIT_ORDER)) for rule in rules]
            )
            agg_exprs.append(max_by(new_values, sort_key).alias(f"set_{names[0]}"))
        for name, (action, amount) in self._additions.items():
            is_effective = after_last_form if name in FORM_FIELDS else True
            increment = when((col("action") == action) & is_effective, amount)
            agg_exprs.append(F.sum(increment).alias(f"added_{name}"))
        return agg_exprs

    def results(self) -> dict[str, Column]:
        """Return the new value of each column that these edits can change."""
        values = {}
        for names in self._groups.values():
            overwrite_column = f"set_{names[0]}"
            values |= {
                name: nvl2(overwrite_column, f"{overwrite_column}.{name}", name)
                for name in names
            }
        for name in self._additions:
            base = values.get(name, name)
            values[name] = coalesce(zeroifnull(base) + col(f"added_{name}"), base)
        return values
