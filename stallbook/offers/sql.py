"""DuckDB reference SQL that computes the expected results of the offer queries in tests."""

from stallbook.functions.sql import (
    expand_template,
    parse_item_time,
    parse_strict_number,
    to_utc,
    format_utc_iso,
    parse_whole_number,
)
from stallbook.schemas import OFFERS
from stallbook.sync.sql import REMOTE_LATEST

_TIMED_SIGHTINGS = f"""
WITH lists AS (
    SELECT response_id, sku, fetched_at, json_extract(try_cast(body AS JSON), '$.offers[*]') AS entries
    FROM (SELECT DISTINCT * FROM offer_responses WHERE http_status < 400)
), entries AS (
    SELECT *, unnest(entries) AS offer, generate_subscripts(entries, 1)::INT AS position FROM lists
)
SELECT {to_utc("fetched_at")} AS fetched_at, response_id, position, offer ->> 'offerId' AS offer_id, sku,
       offer ->> 'listingId' AS listing_id, offer ->> 'marketplaceId' AS marketplace_id,
       offer ->> 'format' AS format, offer ->> 'listingStatus' AS listing_status,
       {parse_whole_number("offer ->> 'availableQuantity'")} AS available_quantity,
       {parse_whole_number("offer ->> 'soldQuantity'")} AS sold_quantity,
       {parse_strict_number("offer ->> '$.pricingSummary.price.value'")} AS price_value,
       offer ->> '$.pricingSummary.price.currency' AS price_currency, {format_utc_iso("fetched_at")} AS last_seen_at
FROM entries WHERE json_type(offer) = 'OBJECT'"""

OFFER_SIGHTINGS = f"SELECT * EXCLUDE (fetched_at) FROM ({_TIMED_SIGHTINGS})"

FAILED_OFFER_REPLIES = f"""
SELECT DISTINCT response_id, sku, {to_utc("fetched_at")} AS fetched_at, http_status,
       if(http_status >= 400, 'http_error', 'unreadable') AS problem
FROM (SELECT *, try_cast(body AS JSON) AS reply FROM offer_responses)
WHERE http_status >= 400 OR json_type(reply) IS DISTINCT FROM 'OBJECT'
   OR json_type(reply, '$.offers') NOT IN ('ARRAY', 'NULL')"""

UPSERT_OFFERS = f"""
WITH seen AS ({_TIMED_SIGHTINGS})
SELECT * FROM offers WHERE NOT EXISTS (FROM seen WHERE seen.offer_id = offers.offer_id)
UNION ALL
SELECT {expand_template("@", OFFERS.columns)} FROM seen
QUALIFY offer_id IS NULL
     OR row_number() OVER (PARTITION BY offer_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1"""

OFFER_PRICE_CHANGES = f"""
SELECT response_id, position, offer_id, price_currency, fetched_at AS changed_at,
       lag(price_value) OVER (
           PARTITION BY offer_id, price_currency ORDER BY fetched_at, response_id, position) AS old_price,
       price_value AS new_price, new_price / nullif(old_price, 0) AS price_ratio
FROM ({_TIMED_SIGHTINGS}) WHERE offer_id NOTNULL AND price_value NOTNULL AND price_currency NOTNULL
QUALIFY old_price <> new_price"""

OFFER_LISTING_DRIFT = f"""
WITH newest AS (FROM listings QUALIFY id = max(id) OVER (PARTITION BY market_item_id, sku))
SELECT offer_id, o.sku, id AS local_id,
       CASE WHEN id IS NULL THEN 'no_listing' WHEN status IS DISTINCT FROM 'listed' THEN 'not_listed'
            WHEN price_currency = 'USD' AND price_value <> list_price THEN 'price'
            WHEN available_quantity <> quantity THEN 'quantity' END AS problem
FROM ({UPSERT_OFFERS}) o LEFT JOIN newest l ON market_item_id = listing_id AND l.sku = o.sku
WHERE offer_id NOTNULL AND listing_status = 'ACTIVE' AND problem NOTNULL"""

OFFER_REFRESH_QUEUE = f"""
SELECT sku, count(*) AS active_offers,
       count(*) FILTER (seen_at IS NULL OR seen_at < TIMESTAMP '2025-12-01') AS stale_offers,
       min(seen_at) AS oldest_seen_at
FROM (SELECT *, {parse_item_time("last_seen_at")} AS seen_at FROM ({UPSERT_OFFERS}))
WHERE listing_status = 'ACTIVE' AND sku <> '' GROUP BY sku HAVING stale_offers > 0"""

SKU_STOCK_POSITION = f"""
WITH listed AS (
    SELECT sku, sum(coalesce(quantity, 0))::BIGINT AS local_units FROM listings WHERE status = 'listed' GROUP BY sku
), reported AS (
    SELECT sku, sum(coalesce(available_quantity, 0))::BIGINT AS report_units FROM ({REMOTE_LATEST}) GROUP BY sku
), offered AS (
    SELECT sku, sum(coalesce(available_quantity, 0))::BIGINT AS offer_units
    FROM offers WHERE listing_status = 'ACTIVE' GROUP BY sku
)
SELECT *, coalesce(local_units, 0) = coalesce(report_units, 0)
          AND coalesce(local_units, 0) = coalesce(offer_units, 0) AS agrees
FROM listed FULL JOIN reported USING (sku) FULL JOIN offered USING (sku) WHERE sku <> ''"""
