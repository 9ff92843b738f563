"""Upsert API responses into the offers table, replacing each stored offer with its latest sighting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stallbook.functions.conditions import not_null
from stallbook.offers.replies import (
    SIGHTING_ORDER,
    parse_replies,
    sightings,
    extract_sightings,
)
from stallbook.operators.keyed import last_per_key, prune_to_batch_keys
from stallbook.operators.skew import salted_join
from stallbook.schemas import (
    INT,
    LONG,
    OFFER_RESPONSES,
    OFFERS,
    TEXT,
    TIMESTAMP,
    Table,
    record,
)
from stallbook.session import checkpointed
from stallbook.sources.store import Store, WriteResult, rebalance_partitions

APPLIED_RESPONSES = Table(
    "applied_responses", record(response_id=LONG), key=("response_id",)
)
FAILED_RESPONSES = Table(
    "failed_responses", record(**OFFER_RESPONSES.types(), problem=TEXT)
)

# The offers table plus a lineage column with each row's source sighting (null for rows from other sources).
TRACED_OFFERS = Table(
    OFFERS.name,
    record(
        **OFFERS.types(),
        sighting=record(fetched_at=TIMESTAMP, response_id=LONG, position=INT)
    ),
    OFFERS.key,
)


@dataclass(frozen=True)
class UpsertResult:
    """Write results for offers merged by ID, offers appended without an ID, and quarantined responses."""

    merged: WriteResult
    added: WriteResult
    failed: WriteResult


def upsert_responses(store: Store, responses: DataFrame) -> UpsertResult:
    """Upsert unprocessed responses into the offers table in a single commit.

    Replaying a response is a no-op, even for offers without an ID, and a late-arriving response never
    overwrites a newer sighting. The result is therefore independent of how the log is split into batches.
    """
    with store.transaction() as transaction:
        parsed = checkpointed(
            parse_replies(transaction.unseen(APPLIED_RESPONSES, responses))
        )
        incoming = extract_sightings(parsed).select(
            *OFFERS.columns, struct(*SIGHTING_ORDER).alias("sighting")
        )
        incoming = checkpointed(incoming)
        incoming_with_id = incoming.filter(not_null("offer_id"))
        traced_offers = transaction.read(TRACED_OFFERS).filter(
            not_null("offer_id", "sighting")
        )
        stored_sightings = traced_offers.select(
            "offer_id", col("sighting").alias("stored")
        )
        upserts = (
            last_per_key(incoming_with_id, ["offer_id"], ["sighting"])
            .join(
                prune_to_batch_keys(stored_sightings, incoming_with_id, ["offer_id"]),
                "offer_id",
                "left",
            )
            .filter(col("stored").isNull() | (col("sighting") > col("stored")))
        )
        transaction.append(APPLIED_RESPONSES, parsed.select("response_id"))
        failed = parsed.filter(not_null("problem")).select(FAILED_RESPONSES.columns)
        return UpsertResult(
            merged=transaction.merge(TRACED_OFFERS, upserts.drop("stored")),
            added=transaction.append(
                TRACED_OFFERS,
                rebalance_partitions(incoming.filter(col("offer_id").isNull())),
            ),
            failed=transaction.append(FAILED_RESPONSES, rebalance_partitions(failed)),
        )


def get_current_offers(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the offers table that `upsert_responses` would produce, without writing it."""
    incoming = checkpointed(sightings(responses))
    incoming_with_id = incoming.filter(not_null("offer_id"))
    unchanged = salted_join(
        offers,
        incoming_with_id.select("offer_id").distinct(),
        ["offer_id"],
        "left_anti",
    )
    latest = last_per_key(incoming_with_id, ["offer_id"], SIGHTING_ORDER)
    new_rows = latest.unionByName(incoming.filter(col("offer_id").isNull()))
    return unchanged.unionByName(new_rows.select(OFFERS.columns))
