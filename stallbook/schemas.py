"""Schemas and merge keys for the tables that the jobs read and maintain."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def record(**field_types: DataType) -> StructType:
    """Build a struct of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and merge key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def has_ids(self) -> bool:
        """Whether the table is keyed by a numeric `id` column."""
        return self.key == ("id",) and self.schema["id"].dataType == LONG

    def types(self, *names: str) -> dict[str, DataType]:
        """Return the data types of the given columns, or of all columns by default."""
        return {name: self.schema[name].dataType for name in names or self.columns}

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


LISTINGS = Table(
    "listings",
    record(
        id=LONG,
        sku=TEXT,
        title=TEXT,
        category=TEXT,
        condition=TEXT,
        status=TEXT,
        list_date=TEXT,
        list_price=DOUBLE,
        bin_price=DOUBLE,
        sold_price=DOUBLE,
        sold_date=TEXT,
        buyer_username=TEXT,
        order_id=TEXT,
        shipping_cost_buyer=DOUBLE,
        shipping_cost_seller=DOUBLE,
        market_fees=DOUBLE,
        tax_collected=DOUBLE,
        cost_of_goods=DOUBLE,
        views=LONG,
        watchers=LONG,
        bids=LONG,
        quantity=LONG,
        relist_count=LONG,
        item_url=TEXT,
        photo_urls=TEXT,
        notes=TEXT,
        last_updated=TEXT,
        market_item_id=TEXT,
    ),
    key=("id",),
)

LISTING_VALUES = tuple(name for name in LISTINGS.columns if name != "id")
BUSINESS_KEY = ("market_item_id", "sku")

# The listing columns in each edit type's payload.
FORM_FIELDS = (
    "sku",
    "title",
    "category",
    "condition",
    "status",
    "list_date",
    "list_price",
    "bin_price",
    "item_url",
    "photo_urls",
    "views",
    "watchers",
    "bids",
    "quantity",
    "relist_count",
    "cost_of_goods",
    "notes",
)
INTEREST_FIELDS = ("views", "watchers", "bids")
COST_FIELDS = ("market_fees", "shipping_cost_seller", "cost_of_goods")
SALE_FIELDS = (
    "sold_price",
    "shipping_cost_buyer",
    "buyer_username",
    "order_id",
    "sold_date",
)

LISTING_EDITS = Table(
    "listing_edits",
    record(
        edit_id=LONG,
        edited_at=TIMESTAMP,
        action=TEXT,
        listing_id=LONG,
        form=record(**LISTINGS.types(*FORM_FIELDS)),
        metrics=record(**LISTINGS.types(*INTEREST_FIELDS, *COST_FIELDS)),
        sale=record(**LISTINGS.types(*SALE_FIELDS)),
    ),
)

EXPORT_FILES = Table(
    "export_files",
    record(file_id=LONG, file_name=TEXT, received_at=TIMESTAMP, content=TEXT),
)

IMPORT_LEDGER = Table(
    "import_ledger",
    record(id=LONG, file_hash=TEXT, file_name=TEXT, imported_at=TEXT),
    key=("id",),
)

# Candidate fields for an item's modification time, in priority order. Only mtime is numeric.
ITEM_TIME_FIELDS = (
    "updated_at",
    "modified",
    "last_modified",
    "lastupdate",
    "last_updated",
    "mtime",
    "modified_at",
    "date_modified",
    "changed_at",
    "created",
    "created_at",
    "listed_at",
)

LOCAL_ITEMS = Table(
    "local_items",
    record(
        line_no=LONG,
        id=TEXT,
        market_item_id=TEXT,
        item_id=TEXT,
        itemid=TEXT,
        sku=TEXT,
        title=TEXT,
        status=TEXT,
        list_price=TEXT,
        **{name: DOUBLE if name == "mtime" else TEXT for name in ITEM_TIME_FIELDS},
    ),
)

INVENTORY_REPORTS = Table(
    "inventory_reports",
    record(report_id=LONG, fetched_at=TIMESTAMP, task=TEXT, content=TEXT),
)

OFFERS = Table(
    "offers",
    record(
        offer_id=TEXT,
        sku=TEXT,
        listing_id=TEXT,
        marketplace_id=TEXT,
        format=TEXT,
        listing_status=TEXT,
        available_quantity=LONG,
        sold_quantity=LONG,
        price_value=DOUBLE,
        price_currency=TEXT,
        last_seen_at=TEXT,
    ),
    key=("offer_id",),
)

OFFER_RESPONSES = Table(
    "offer_responses",
    record(
        response_id=LONG, sku=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
    ),
)

SYNC_RUNS = Table(
    "sync_runs",
    record(
        id=LONG,
        started_at=TEXT,
        ended_at=TEXT,
        source=TEXT,
        items_seen=LONG,
        offers_seen=LONG,
        notes=TEXT,
    ),
    key=("id",),
)

RUN_EVENTS = Table(
    "run_events",
    record(
        event_id=LONG,
        run_id=LONG,
        kind=TEXT,
        happened_at=TIMESTAMP,
        source=TEXT,
        items_seen=LONG,
        offers_seen=LONG,
        notes=TEXT,
    ),
)

PUSH_RESULTS = Table(
    "push_results",
    record(
        result_id=LONG,
        run_id=LONG,
        item_key=TEXT,
        call_kind=TEXT,
        had_remote=BOOLEAN,
        reply=TEXT,
        error=TEXT,
        answered_at=TIMESTAMP,
    ),
)
