"""Tests for the offers upsert across multiple runs. All responses are synthetic, including the malformed ones."""

import json

from pyspark.sql.functions import explode, lit

from stallbook.functions.documents import parse_json_object
from stallbook.offers.job import FAILED_RESPONSES, upsert_responses
from stallbook.schemas import OFFER_RESPONSES, OFFERS
from tests.support import at, make_df, put, values


def reply(response_id, *offers, **overrides):
    fields = {
        "response_id": response_id,
        "sku": "A",
        "fetched_at": at(response_id),
        "http_status": 200,
    }
    return fields | {"body": json.dumps({"offers": offers})} | overrides


def test_rerun_does_not_duplicate_offers_without_id(spark, store):
    responses = make_df(
        spark, OFFER_RESPONSES, [reply(1, {"offerId": "o"}, {}, {})] * 2
    )
    for _ in range(2):
        upsert_responses(store, responses)
    assert values(store.read(OFFERS), "offer_id") == [None, None, "o"]
    assert store.version() == 1


def test_upsert_replaces_existing_row_but_ignores_stale_response(spark, store):
    put(
        store,
        OFFERS,
        [{"offer_id": "o", "format": "AUCTION", "last_seen_at": "2030-01-01T00:00:00"}]
        * 2,
    )
    for response_id in (5, 3):
        response = reply(response_id, {"offerId": "o", "soldQuantity": response_id})
        upsert_responses(store, make_df(spark, OFFER_RESPONSES, [response]))
    assert values(store.read(OFFERS), "format", "sold_quantity") == [(None, 5)]


def test_failed_and_malformed_responses_are_quarantined_with_bodies(spark, store):
    responses = [
        reply(1),
        reply(2, http_status=503, body="busy"),
        reply(3, body='{"offers": [{}'),
        reply(4, body=None),
    ]
    upsert_responses(store, make_df(spark, OFFER_RESPONSES, responses))
    assert values(store.read(FAILED_RESPONSES), "response_id", "problem", "body") == [
        (2, "http_error", "busy"),
        (3, "unreadable", '{"offers": [{}'),
        (4, "unreadable", None),
    ]
    assert store.read(OFFERS).count() == 0


def test_duplicate_json_key_uses_last_value(spark, store):
    body = '{"offers": [{"offerId": "first", "offerId": "last"}, {"offerId": "other"}]}'
    upsert_responses(store, make_df(spark, OFFER_RESPONSES, [reply(1, body=body)]))
    assert values(store.read(OFFERS), "offer_id") == ["last", "other"]


def test_parse_json_object_rejects_wrapper_injection(spark):
    # All bodies except the last are deliberately invalid JSON.
    bodies = [
        '{"a": 1}],"x":[1',
        '1],"documents":[{"a": 1}',
        '{}],"documents":[{},{"a": 1}',
        '{"a": 1},{}]}',
    ]
    bodies.append('{"a": 2}')
    bodies_df = spark.range(1).select(explode(lit(bodies)).alias("body"))
    assert values(
        bodies_df.select(parse_json_object("body", "a int").alias("read")), "read"
    ) == [None] * 4 + [(2,)]
