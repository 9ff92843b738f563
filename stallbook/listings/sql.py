"""DuckDB reference SQL that computes the expected results of the listing queries in tests."""

from stallbook.functions.sql import (
    PROFIT_CENTS,
    expand_template,
    parse_iso_date,
    to_utc,
    format_utc_iso,
)
from stallbook.schemas import (
    COST_FIELDS,
    FORM_FIELDS,
    INTEREST_FIELDS,
    LISTING_VALUES,
    LISTINGS,
    TEXT,
)

_COLUMNS = expand_template("@", LISTINGS.columns)
_FORM_TEXT_COLUMNS = [
    name for name, dtype in LISTINGS.types(*FORM_FIELDS).items() if dtype == TEXT
]
_NUMERIC_COLUMNS = [
    name for name, dtype in LISTINGS.types(*LISTING_VALUES).items() if dtype != TEXT
]

# Deduplicated edits with a global sequence number (`place`) and an ISO timestamp string (`stamp`).
_EDITS = f"""
SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS place, {format_utc_iso("edited_at")} AS stamp
FROM (SELECT DISTINCT * FROM listing_edits)"""

_FORMS = f"""
SELECT edit_id, listing_id, action, place, stamp,
       {expand_template("nullif(form.@, '') AS @", _FORM_TEXT_COLUMNS)},
       {expand_template("nullif(form.@, 0) AS @", ("list_price", "bin_price"))},
       {expand_template("form.@ AS @", (*INTEREST_FIELDS, "quantity", "relist_count"))},
       coalesce(form.cost_of_goods, 0) AS cost_of_goods
FROM ({_EDITS})"""

_LATEST_PER_LISTING = "QUALIFY place = max(place) OVER (PARTITION BY listing_id)"

NEEDS_REPAIR = "coalesce(status, '') IN ('sold', '') AND coalesce(sold_date, '') = '' AND coalesce(sold_price, 0) = 0"

ADD_LISTINGS = f"""
SELECT edit_id, {_COLUMNS} FROM (
    SELECT *, (SELECT greatest(max(id), 0) FROM listings) + row_number() OVER (ORDER BY place) AS id,
           {expand_template("0::DOUBLE AS @", ("shipping_cost_buyer", "shipping_cost_seller", "market_fees", "tax_collected"))},
           {expand_template("NULL::VARCHAR AS @", ("sold_date", "buyer_username", "order_id", "market_item_id"))},
           NULL::DOUBLE AS sold_price, stamp AS last_updated
    FROM ({_FORMS}) WHERE action = 'add'
)"""

EDIT_LISTINGS = f"""
WITH asked AS (
    SELECT f.*, l.market_item_id, l.sku AS old_sku
    FROM (FROM ({_FORMS}) WHERE action = 'edit' {_LATEST_PER_LISTING}) f JOIN listings l ON l.id = f.listing_id
), judged AS (
    SELECT *, CASE WHEN a.sku IS DISTINCT FROM old_sku AND (
        EXISTS (FROM listings o WHERE o.id <> a.listing_id AND o.market_item_id = a.market_item_id AND o.sku = a.sku)
        OR EXISTS (FROM asked o
                   WHERE o.listing_id < a.listing_id AND o.market_item_id = a.market_item_id AND o.sku = a.sku)
    ) THEN 'refused' ELSE 'edited' END AS verdict
    FROM asked a
)
SELECT l.* REPLACE ({expand_template("if(verdict = 'edited', j.@, l.@) AS @", FORM_FIELDS)},
                    if(verdict = 'edited', stamp, last_updated) AS last_updated),
       coalesce(verdict, 'untouched') AS outcome
FROM listings l LEFT JOIN judged j ON l.id = j.listing_id"""

BULK_UPDATE_METRICS = f"""
WITH updates AS (
    SELECT listing_id, max(stamp) AS stamp,
           {expand_template("coalesce(sum(metrics.@), 0)::BIGINT AS @", INTEREST_FIELDS)},
           {expand_template("arg_max(metrics.@, place) FILTER (metrics.@ <> 0) AS @", COST_FIELDS)}
    FROM ({_EDITS}) WHERE action = 'metrics' GROUP BY listing_id
)
SELECT l.* REPLACE ({expand_template("if(stamp IS NULL, l.@, coalesce(l.@, 0) + u.@) AS @", INTEREST_FIELDS)},
                    {expand_template("if(stamp IS NULL, l.@, coalesce(u.@, l.@, 0)) AS @", COST_FIELDS)},
                    coalesce(stamp, last_updated) AS last_updated)
FROM listings l LEFT JOIN updates u ON id = listing_id"""

MARK_SOLD = f"""
SELECT l.* REPLACE (
    {expand_template("if(stamp IS NULL, l.@, sale.@) AS @", ("sold_price", "shipping_cost_buyer", "sold_date"))},
    {expand_template("if(stamp IS NULL, l.@, nullif(sale.@, '')) AS @", ("buyer_username", "order_id"))},
    if(stamp IS NULL, status, 'sold') AS status, coalesce(stamp, last_updated) AS last_updated)
FROM listings l LEFT JOIN (FROM ({_EDITS}) WHERE action = 'sold' {_LATEST_PER_LISTING}) ON id = listing_id"""

RELIST_LISTINGS = f"""
WITH relists AS (
    SELECT listing_id, max(stamp) AS stamp, count(*) AS times FROM ({_EDITS}) WHERE action = 'relist' GROUP BY ALL
)
SELECT l.* REPLACE (if(stamp IS NULL, status, 'listed') AS status,
                    if(stamp IS NULL, relist_count, coalesce(relist_count, 0) + times) AS relist_count,
                    coalesce(stamp[:10], list_date) AS list_date, coalesce(stamp, last_updated) AS last_updated)
FROM listings l LEFT JOIN relists ON id = listing_id"""

DELETE_LISTINGS = """
SELECT * FROM listings WHERE NOT EXISTS (FROM listing_edits WHERE action = 'delete' AND listing_id = id)"""

BULK_ACTIONS_BY_FILTER = f"""
WITH relisted AS (
    SELECT * REPLACE (if(relist, 'listed', status) AS status, if(relist, '2026-01-01', list_date) AS list_date,
                      if(relist, coalesce(relist_count, 0) + 1, relist_count) AS relist_count)
    FROM (SELECT *, status IN ('archived', 'returned') AND regexp_matches(category, 'DÉCOR|^tools', 'i') AS relist
          FROM listings)
), measured AS (
    SELECT * REPLACE (if(metrics, coalesce(views, 0) + 10, views) AS views,
                      if(metrics, coalesce(watchers, 0) + 1, watchers) AS watchers,
                      if(metrics, 1.25, market_fees) AS market_fees,
                      {expand_template("if(metrics, coalesce(@, 0), @) AS @", ("bids", "shipping_cost_seller", "cost_of_goods"))})
    FROM (SELECT *, status IN ('listed', 'draft') AS metrics FROM relisted)
), marked AS (
    SELECT * REPLACE (if(sold, 'sold', status) AS status, if(sold, 9.5, sold_price) AS sold_price,
                      if(sold, 0, shipping_cost_buyer) AS shipping_cost_buyer, if(sold, NULL, order_id) AS order_id,
                      if(sold, 'lot_buyer', buyer_username) AS buyer_username,
                      if(sold, '2025-12-31', sold_date) AS sold_date)
    FROM (SELECT *, status = 'listed' AND category ILIKE '%home%' AND sku ILIKE '%lot%' AS sold FROM measured)
)
SELECT * EXCLUDE (relist, metrics, sold)
         REPLACE (if(relist OR metrics OR sold, '2026-01-01T00:00:00', last_updated) AS last_updated),
       list_filter([{expand_template("if(@, '@', NULL)", ("relist", "metrics", "sold"))}], lambda name: name NOTNULL) AS actions
FROM marked WHERE (status IN ('draft', 'archived') AND sku ILIKE 'misc%') IS NOT TRUE"""

FIX_STATUSES = f"""
SELECT * REPLACE (if(repaired, 'listed', status) AS status,
                  if(repaired, '2026-01-01 00:00:00', last_updated) AS last_updated)
FROM (SELECT *, {NEEDS_REPAIR} AS repaired FROM listings)"""

DEDUPE_LISTINGS = """
SELECT *, count(*) OVER same_key - 1 AS removed FROM listings
WINDOW same_key AS (PARTITION BY market_item_id, sku)
QUALIFY id = min(id) OVER same_key"""

LISTING_STATUS_HISTORY = f"""
WITH edits AS ({_EDITS}), events AS (
    SELECT id AS listing_id, status, NULL::TIMESTAMP AS valid_from, 0 AS place FROM listings
    UNION ALL
    SELECT listing_id,
           CASE action WHEN 'edit' THEN nullif(form.status, '') WHEN 'sold' THEN 'sold'
                       WHEN 'relist' THEN 'listed' ELSE 'deleted' END,
           {to_utc("edited_at")}, place
    FROM edits e
    WHERE action IN ('edit', 'sold', 'relist', 'delete') AND listing_id IN (SELECT id FROM listings)
      AND NOT EXISTS (FROM edits d WHERE d.listing_id = e.listing_id AND d.action = 'delete' AND d.place < e.place)
), changes AS (
    FROM events
    QUALIFY place = 0 OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY listing_id ORDER BY place)
)
SELECT listing_id, row_number() OVER in_order AS version, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY listing_id ORDER BY place)"""

LISTING_SEARCH = f"""
SELECT *, {PROFIT_CENTS} / 100 AS net_profit FROM listings
WHERE status IN ('listed', 'draft') AND regexp_matches(category, 'DÉCOR|^tools|electronics', 'i')
  AND regexp_matches(sku, '^[a-d][0-9]-|lot', 'i')
ORDER BY id DESC"""

LISTING_LABELS = "SELECT id, concat('[', id, '] ', sku, ' - ', title) AS label, id AS label_id FROM listings"

_QUALITY_CHECKS = {
    "no_item_id": "status = 'listed' AND coalesce(market_item_id, '') = ''",
    "odd_item_id": "NOT regexp_full_match(market_item_id, '[0-9]*')",
    "repeated_key": "market_item_id IS NOT NULL AND sku IS NOT NULL AND holders > 1",
    "unknown_status": "coalesce(status, '') NOT IN ('draft', 'listed', 'sold', 'returned', 'archived')",
    "sold_without_sale": f"status = 'sold' AND {NEEDS_REPAIR}",
    "bad_date": "(list_date <> '' AND listed_on IS NULL) OR (sold_date <> '' AND sold_on IS NULL)",
    "sold_before_listed": "sold_on < listed_on",
    "negative_number": " OR ".join(f"{name} < 0" for name in _NUMERIC_COLUMNS),
}

LISTING_QUALITY_REPORT = f"""
WITH checked AS (
    SELECT *, {parse_iso_date("list_date")} AS listed_on, {parse_iso_date("sold_date")} AS sold_on,
           count(*) OVER (PARTITION BY market_item_id, sku) AS holders
    FROM listings
)
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failing, min(id) AS first_id FROM checked WHERE {failure_condition}"
    for name, failure_condition in _QUALITY_CHECKS.items()
)

NEAR_DUPLICATE_TITLES = r"""
WITH titles AS (
    SELECT id, list_sort(list_distinct(list_transform(
               regexp_extract_all(title, '[\pL\p{Nd}]+'), lambda word: lower(word)))) AS words,
           min(id) OVER (PARTITION BY words) AS leader
    FROM listings WHERE status = 'listed' AND len(words) > 0
), leader_words AS (
    SELECT id, len(words) AS size, unnest(words) AS word FROM titles WHERE id = leader
)
SELECT leader AS id_a, id AS id_b, 1::DOUBLE AS similarity FROM titles WHERE id <> leader
UNION ALL
SELECT a.id, b.id, count(*) / (a.size + b.size - count(*))
FROM leader_words a JOIN leader_words b ON a.word = b.word AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
