"""DuckDB reference SQL that the tests use to verify the sync queries."""

from stallbook.functions.sql import (
    csv_lines,
    expand_template,
    filled,
    header_positions,
    parse_item_time,
    parse_lenient_count,
    parse_lenient_number,
    normalized_status,
)
from stallbook.schemas import ITEM_TIME_FIELDS
from stallbook.sync.items import COMPARED_FIELDS
from stallbook.sync.remote import REPORT_HEADERS

_REPORT_FILES = r"""(
    SELECT report_id AS file_id, content, regexp_extract(content, '^\x{FEFF}?[\r\n]*(.*)', 1) AS header,
           list_transform([',', chr(9), ';'], lambda mark: len(string_split(header, mark))) AS counts,
           [',', chr(9), ';'][list_position(counts, list_max(counts))] AS delimiter
    FROM inventory_reports WHERE content IS NOT NULL
)"""

REMOTE_ITEMS = f"""
WITH lines AS ({csv_lines(_REPORT_FILES)}), texts AS (
    SELECT file_id, row_no AS line_no,
           {expand_template("max(nullif(cells[position], '')) FILTER (field = '@') AS @", REPORT_HEADERS)}
    FROM lines JOIN ({header_positions("lines", REPORT_HEADERS)}) USING (file_id)
    WHERE row_no > 0 GROUP BY file_id, row_no
)
SELECT file_id AS report_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
       coalesce(market_item_id, sku) AS item_key, market_item_id, sku, title, status,
       {parse_lenient_number("list_price")} AS list_price,
       {expand_template(parse_lenient_count("@") + " AS @", ("sold_quantity", "available_quantity"))}
FROM texts WHERE coalesce({expand_template("texts.@", REPORT_HEADERS)}) IS NOT NULL"""

REMOTE_LATEST = f"""
SELECT item_key, report_id, row_no, {expand_template("@", REPORT_HEADERS)}, count(*) OVER (PARTITION BY item_key) AS records
FROM ({REMOTE_ITEMS}) JOIN inventory_reports USING (report_id) WHERE item_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY fetched_at DESC, report_id DESC, row_no DESC) = 1"""

REPORT_TASK_RESULTS = f"""
WITH replies AS (
    SELECT report_id, CASE WHEN json_type(try_cast(task AS JSON)) = 'OBJECT' THEN task END AS reply
    FROM inventory_reports
)
SELECT report_id, reply ->> 'taskId' AS task_id, reply ->> 'status' AS task_status,
       {filled("reply ->> 'resultFileUrl'", "reply ->> '$.resultFileUrls[0]'")} AS result_url,
       CASE WHEN reply IS NULL THEN 'unreadable'
            WHEN task_status IN ('FAILED', 'ABORTED') THEN 'failed'
            WHEN task_status IN ('COMPLETED', 'COMPLETED_WITH_ERRORS') THEN if(result_url IS NULL, 'no_url', 'ready')
            ELSE 'unfinished' END AS outcome
FROM replies"""

SYNC_VIEW = f"""
SELECT id, sku, title, status, list_price, sold_price, market_item_id,
       {filled("last_updated", "sold_date", "list_date")} AS updated_at
FROM listings"""

SYNC_VIEW_PROFILE = f"""
SELECT true AS view_exists, count(*) AS total_rows, count(updated_at) AS with_updated_at,
       count(*) FILTER (updated_at >= '2025-10-01') AS recent,
       coalesce(list(struct_pack(id, sku, updated_at) ORDER BY id) FILTER (updated_at NOTNULL), [])[:5] AS samples
FROM ({SYNC_VIEW})"""

_KEYED_LISTINGS = f"SELECT *, coalesce(nullif(market_item_id, ''), id::VARCHAR) AS item_key FROM ({SYNC_VIEW})"


def _latest_listings_sql(where: str = "true") -> str:
    return f"FROM ({_KEYED_LISTINGS}) WHERE {where} QUALIFY id = max(id) OVER (PARTITION BY item_key)"


def _comparison_sql(local_sql: str) -> str:
    """Build a full outer join of local and remote items with their normalized values, `changed` and `action`."""
    return f"""
    SELECT item_key, l.id AS listing_id,
           {expand_template("nullif(l.@, '') AS local_@, nullif(r.@, '') AS remote_@", ("sku", "title"))},
           nullif({normalized_status("l.status")}, '') AS local_status,
           nullif({normalized_status("r.status")}, '') AS remote_status,
           l.list_price AS local_list_price, r.list_price AS remote_list_price,
           list_filter([{expand_template("if(local_@ IS DISTINCT FROM remote_@, '@', NULL)", COMPARED_FIELDS)}],
                       lambda name: name NOTNULL) AS changed,
           CASE WHEN r.report_id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'deleted'
                WHEN changed = [] THEN 'skipped' ELSE 'updated' END AS action
    FROM ({local_sql}) l FULL JOIN ({REMOTE_LATEST}) r USING (item_key)"""


_LISTING_COMPARISON = _comparison_sql(_latest_listings_sql())
_ACTION_COLUMNS = "item_key AS id, action, if(action = 'deleted', 'reconcile-delete', 'upsert') AS reason, '' AS error"

SYNC_LISTINGS = f"SELECT {_ACTION_COLUMNS} FROM ({_LISTING_COMPARISON})"

SYNC_DRY_RUN = f"""
SELECT DISTINCT item_key AS id, 'skipped' AS action, 'dry-run' AS reason, '' AS error FROM ({_KEYED_LISTINGS})"""

SYNC_FROM_VIEW = (
    f"{SYNC_DRY_RUN} WHERE {parse_item_time('updated_at')} >= TIMESTAMP '2025-10-01'"
)

SYNC_SINCE = f"""
SELECT {_ACTION_COLUMNS}
FROM ({_comparison_sql(_latest_listings_sql(parse_item_time("updated_at") + " >= TIMESTAMP '2025-10-01'"))})
WHERE action <> 'deleted' OR item_key NOT IN (SELECT item_key FROM ({_KEYED_LISTINGS}))"""

SYNC_FIELD_CHANGES = f"""
SELECT item_key, listing_id, changed, {expand_template("local_@, remote_@", COMPARED_FIELDS)}
FROM ({_LISTING_COMPARISON}) WHERE action = 'updated'"""

SYNC_KEY_COLLISIONS = f"""
SELECT 'local' AS side, item_key, count(*) AS row_count, count(DISTINCT nullif(sku, '')) AS distinct_skus,
       last(sku ORDER BY id) AS kept_sku
FROM ({_KEYED_LISTINGS}) GROUP BY item_key HAVING count(*) > 1
UNION ALL
SELECT 'remote', item_key, count(*), count(DISTINCT sku), last(sku ORDER BY fetched_at, report_id, row_no)
FROM ({REMOTE_ITEMS}) JOIN inventory_reports USING (report_id)
WHERE item_key IS NOT NULL GROUP BY item_key HAVING count(*) > 1"""

SYNC_REMATCH = f"""
WITH lone AS (
    SELECT item_key, listing_id, action, coalesce(local_sku, remote_sku) AS sku
    FROM ({_LISTING_COMPARISON}) WHERE action IN ('added', 'deleted')
), by_suffix AS (
    SELECT a.item_key AS local_key, d.item_key AS remote_key, a.listing_id, 'decimal_suffix' AS matched_by
    FROM lone a JOIN lone d ON a.item_key = d.item_key || '.0' WHERE a.action = 'added' AND d.action = 'deleted'
), singles AS (
    FROM lone WHERE item_key NOT IN (SELECT unnest([local_key, remote_key]) FROM by_suffix)
    QUALIFY count(*) OVER (PARTITION BY action, sku) = 1
)
FROM by_suffix
UNION ALL
SELECT a.item_key, d.item_key, a.listing_id, 'sku'
FROM singles a JOIN singles d USING (sku) WHERE a.action = 'added' AND d.action = 'deleted'"""

SYNC_REMOTE_MIRROR = f"""
SELECT item_key, {expand_template("if(action = 'skipped', r.@, l.@) AS @", COMPARED_FIELDS)}, sold_quantity, available_quantity
FROM ({_latest_listings_sql()}) l JOIN ({_LISTING_COMPARISON}) USING (item_key) LEFT JOIN ({REMOTE_LATEST}) r USING (item_key)"""

SYNC_CUSTOM_ADAPTERS = f"""
WITH items AS (
    SELECT *, {filled("market_item_id", "id", "sku", "itemid", "item_id")} AS item_key FROM local_items
), calls AS (
    SELECT item_key, l.line_no IS NULL AS is_delete,
           CASE WHEN is_delete THEN if(sold_quantity > 0, 'has sales', '')
                ELSE if(coalesce(l.list_price, '') = '', 'no price', '') END AS error,
           CASE WHEN error <> '' THEN 'errors' WHEN is_delete THEN 'deleted' WHEN l.title = r.title THEN 'skipped'
                WHEN r.report_id IS NULL THEN 'added' ELSE 'updated' END AS action
    FROM (FROM items WHERE item_key NOTNULL QUALIFY line_no = max(line_no) OVER (PARTITION BY item_key)) l
    FULL JOIN ({REMOTE_LATEST}) r USING (item_key)
)
SELECT item_key AS id, action,
       if(error <> '', if(is_delete, 'end_item', 'push_item'), if(is_delete, 'reconcile-delete', 'upsert')) AS reason,
       error
FROM calls
UNION ALL
SELECT '(unknown)', 'skipped', 'no-id-key', '' FROM items WHERE item_key IS NULL"""

LOCAL_ITEM_KEYS = f"""
WITH choices AS (
    SELECT line_no, market_item_id, nullif({filled("id", "market_item_id", "item_id", "itemid")}, 'None') AS own,
           nullif({filled("sku")}, 'None') AS by_sku, row_number() OVER (ORDER BY line_no) AS place
    FROM local_items
)
SELECT line_no, coalesce(own, by_sku, place::VARCHAR) AS normal_id,
       CASE WHEN own NOTNULL THEN 'identifier' WHEN by_sku NOTNULL THEN 'sku' ELSE 'position' END AS id_source,
       coalesce(nullif(market_item_id, ''), normal_id) AS item_key
FROM choices"""

# All parseable timestamps for each item, with the priority of their source field.
ITEM_TIME_READINGS = f"""
WITH texts AS (
    SELECT line_no, unnest([{expand_template("'@'", ITEM_TIME_FIELDS)}]) AS time_field,
           unnest(range({len(ITEM_TIME_FIELDS)})) AS preference,
           unnest([{expand_template("@::VARCHAR", ITEM_TIME_FIELDS)}]) AS written, mtime
    FROM local_items
)
SELECT line_no, time_field, preference,
       CASE WHEN time_field <> 'mtime' THEN {parse_item_time("written")}
            WHEN mtime >= -62135596800 AND mtime < 253402300800 THEN make_timestamp((mtime * 1e6)::BIGINT)
       END AS instant
FROM texts WHERE instant IS NOT NULL"""

LOCAL_ITEM_TIMES = f"""
SELECT line_no, arg_min(time_field, preference) AS time_field, arg_min(instant, preference) AS changed_at,
       coalesce(arg_min(instant, preference) >= TIMESTAMP '2025-10-01', false) AS is_recent
FROM local_items LEFT JOIN ({ITEM_TIME_READINGS}) USING (line_no) GROUP BY line_no"""

_LOCAL_AMOUNT_FIELDS = (
    "shipping_cost_seller",
    "market_fees",
    "tax_collected",
    "cost_of_goods",
)

ADOPT_REMOTE_ITEMS = f"""
WITH strays AS MATERIALIZED (
    FROM ({REMOTE_LATEST})
    WHERE market_item_id IS NOT NULL AND item_key NOT IN (SELECT item_key FROM ({_KEYED_LISTINGS}))
), linked AS MATERIALIZED (
    SELECT l.id AS stored_id, l.* REPLACE (remote_key AS market_item_id)
    FROM ({SYNC_REMATCH}) JOIN listings l ON l.id = listing_id
    WHERE remote_key IN (SELECT item_key FROM strays)
      AND (matched_by = 'decimal_suffix' OR coalesce(l.market_item_id, '') = '')
), adopted AS (
    FROM linked
    UNION ALL BY NAME
    SELECT (SELECT greatest(max(id), 0) FROM listings) + row_number() OVER (ORDER BY item_key) AS id,
           market_item_id, title, list_price, coalesce(sku, '') AS sku, {normalized_status("status")} AS status,
           available_quantity AS quantity, {expand_template("0::DOUBLE AS @", _LOCAL_AMOUNT_FIELDS)}, 0::BIGINT AS relist_count
    FROM strays WHERE item_key NOT IN (SELECT market_item_id FROM linked)
)
SELECT * REPLACE ('2026-01-01T00:00:00' AS last_updated) FROM adopted"""
