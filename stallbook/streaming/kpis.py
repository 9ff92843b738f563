"""Per-category dashboard KPIs, updated incrementally from a stream of edits.

The KPIs depend only on columns that edits overwrite, so each listing's state is just its latest values by
event time. It stays small regardless of edit volume and is unaffected by duplicate or out-of-order
edits. Each micro-batch subtracts the changed listings' old contributions and adds their new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.conditions import not_null
from stallbook.functions.money import EXPENSE_COLUMNS, INCOME_COLUMNS
from stallbook.listings.effects import ACTIONS, EditEffects
from stallbook.operators.keyed import prune_to_batch_keys
from stallbook.reports.dashboard import contributions, convert_to_dollars
from stallbook.schemas import BOOLEAN, DOUBLE, LISTINGS, LONG, TEXT, Table, record
from stallbook.sources.store import Store, Transaction
from stallbook.streaming.sink import start_job

_COLUMNS = ("category", "status", *INCOME_COLUMNS, *EXPENSE_COLUMNS)
_KEY = ("is_added", "origin_id")

# Current state of each listing. `origin_id` is the stored listing's ID, or the ID of the edit that added it.
LIVE_LISTINGS = Table(
    "live_listings",
    record(is_added=BOOLEAN, origin_id=LONG, **LISTINGS.types(*_COLUMNS)),
    _KEY,
)
LIVE_KPIS = Table(
    "live_kpis",
    record(
        category=TEXT,
        listings=LONG,
        active_listings=LONG,
        sold=LONG,
        gross_cents=DOUBLE,
        profit_cents=DOUBLE,
    ),
)


def watch_kpis(
    store: Store, listings: DataFrame, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish KPIs after each micro-batch of edits. `listings` is read only on the first run."""
    with store.transaction() as transaction:
        if not transaction.has(LIVE_LISTINGS):
            initial = listings.select(
                lit(False).alias("is_added"), col("id").alias("origin_id"), *_COLUMNS
            )
            _publish_kpis(
                transaction,
                _signed_contributions(
                    transaction.append(LIVE_LISTINGS, initial).rows, 1
                ),
            )

    # Treat an add as an edit to a new listing, keyed by the edit ID.
    is_add = col("action") == "add"
    keyed_edits = edits.filter(col("action").isin(*ACTIONS)).withColumns(
        {
            "is_added": is_add,
            "origin_id": when(is_add, col("edit_id")).otherwise(col("listing_id")),
            "action": when(is_add, "edit").otherwise(col("action")),
        }
    )
    effects = EditEffects(columns=_COLUMNS)
    updates = (
        keyed_edits.filter(not_null("origin_id"))
        .groupBy(*_KEY)
        .agg(*effects.aggregates())
    )
    return start_job(
        updates,
        store,
        LIVE_KPIS.name,
        lambda batch: _apply_listing_changes(store, effects, batch),
        every,
    )


def read_live_kpis(store: Store) -> DataFrame:
    """Return the latest published KPIs for each category."""
    return convert_to_dollars(store.read(LIVE_KPIS))


def _apply_listing_changes(
    store: Store, effects: EditEffects, updates: DataFrame
) -> None:
    with store.transaction() as transaction:
        current = prune_to_batch_keys(transaction.read(LIVE_LISTINGS), updates, _KEY)
        joined = updates.join(
            current.withColumn("before", struct(*_COLUMNS)), list(_KEY), "left"
        )
        edited = joined.filter(col("is_added") | col("before").isNotNull()).withColumns(
            effects.results()
        )
        merge_source = edited.select(*LIVE_LISTINGS.columns, "before", "is_deleted")
        changed = transaction.merge(
            LIVE_LISTINGS, merge_source, deleted=col("is_deleted")
        ).rows
        retractions = _signed_contributions(
            changed.filter(not_null("before")).select("before.*"), -1
        )
        additions = _signed_contributions(changed.filter(~col("is_deleted")), 1)
        _publish_kpis(
            transaction,
            transaction.read(LIVE_KPIS).unionByName(retractions).unionByName(additions),
        )


def _signed_contributions(listings: DataFrame, sign: int) -> DataFrame:
    return listings.select(
        "category",
        *[(sign * expr).alias(name) for name, expr in contributions().items()]
    )


def _publish_kpis(transaction: Transaction, kpi_contributions: DataFrame) -> None:
    totals = [
        F.sum(name).alias(name) for name in LIVE_KPIS.columns if name != "category"
    ]
    transaction.replace(
        LIVE_KPIS,
        kpi_contributions.groupBy("category").agg(*totals).filter(col("listings") > 0),
    )
