"""DuckDB reference SQL that the tests use to compute the expected results of the import queries."""

from itertools import chain

from stallbook.functions.sql import (
    csv_lines,
    expand_template,
    parse_export_date,
    header_positions,
    parse_lenient_number,
    money_sum,
    normalized_status,
    quote_literals,
    parse_strict_number,
    trim_whitespace,
    parse_whole_number,
)
from stallbook.imports.layout import (
    ACTIVE_MARKERS,
    EXPORT_HEADERS,
    MARKETPLACE_MARKERS,
    MISSING_TOKENS,
)
from stallbook.imports.rows import AMOUNT_COLUMNS, COUNT_COLUMNS, DATE_COLUMNS
from stallbook.schemas import LISTING_VALUES

_VALUES = expand_template("@", LISTING_VALUES)
_EXPORTED_AMOUNTS = ("list_price", "bin_price", "sold_price", "shipping_cost_buyer")
_EXPORTED_COUNTS = ("views", "watchers", "bids", "quantity")

_LINES = csv_lines("(SELECT file_id, ',' AS delimiter, content FROM export_files)")

EXPORT_RECORDS = f"""
WITH lines AS ({_LINES})
SELECT file_id, r.row_no, list_transform(
    list_resize(r.cells, len(h.cells)),
    lambda cell: CASE WHEN NOT list_contains([{quote_literals(MISSING_TOKENS)}], cell) THEN cell END) AS cells
FROM lines r JOIN lines h USING (file_id)
WHERE r.row_no > 0 AND h.row_no = 0"""

EXPORT_FILE_ROUTES = f"""
WITH files AS (
    SELECT file_id, coalesce(cells, []) AS headers,
           list_transform(headers, lambda cell: {trim_whitespace("cell")}) AS bare
    FROM export_files LEFT JOIN (FROM ({_LINES}) WHERE row_no = 0) USING (file_id)
)
SELECT file_id, headers,
       CASE WHEN headers && [{quote_literals(MARKETPLACE_MARKERS)}] THEN 'marketplace'
            WHEN headers && [{quote_literals(LISTING_VALUES)}] THEN 'template'
            ELSE 'unmapped' END AS route,
       CASE WHEN (bare && [{quote_literals(ACTIVE_MARKERS)}]) AND NOT (bare && ['Status', 'Listing Status', 'Result'])
                THEN 'active'
            WHEN list_transform(bare, lambda cell: lower(cell)) && ['status', 'listing status', 'result']
                THEN 'column'
            ELSE 'inferred' END AS status_rule
FROM files"""

EXPORT_HEADER_MAPPING = header_positions(f"({_LINES})", EXPORT_HEADERS)

UNKNOWN_EXPORT_HEADERS = f"""
SELECT route, header, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id
FROM (SELECT file_id, route, unnest(headers) AS header FROM ({EXPORT_FILE_ROUTES}))
WHERE if(route = 'marketplace',
         lower({trim_whitespace("header")}) NOT IN ({quote_literals(chain(*EXPORT_HEADERS.values())).lower()}),
         header NOT IN ('id', {quote_literals(LISTING_VALUES)}))
GROUP BY route, header"""

_MAPPED_CELLS = f"""
SELECT file_id, row_no, field, cells[position] AS cell, {parse_strict_number("cell")} AS number,
       {parse_whole_number("cell")} AS whole, {parse_export_date("cell")} AS iso_day
FROM ({EXPORT_RECORDS}) JOIN ({EXPORT_HEADER_MAPPING}) USING (file_id)"""

_PLAIN_TEXT = [
    name
    for name in LISTING_VALUES
    if name not in (*AMOUNT_COLUMNS, *COUNT_COLUMNS, *DATE_COLUMNS, "status")
]

MARKETPLACE_ROWS = f"""
WITH fields AS (
    SELECT file_id, row_no,
           {expand_template("max(cell) FILTER (field = '@') AS @", _PLAIN_TEXT)},
           {expand_template("max(iso_day) FILTER (field = '@') AS @", DATE_COLUMNS)},
           {expand_template("max(coalesce(number, 0)) FILTER (field = '@') AS @", _EXPORTED_AMOUNTS)},
           {expand_template("max(if(number IS NULL, 0, whole)) FILTER (field = '@') AS @", _EXPORTED_COUNTS)},
           {expand_template("0::DOUBLE AS @", [name for name in AMOUNT_COLUMNS if name not in _EXPORTED_AMOUNTS])},
           0::BIGINT AS relist_count,
           max(cell) FILTER (field = 'status') AS status_cell,
           bool_or(field IN ({quote_literals(_EXPORTED_COUNTS)}) AND number IS NOT NULL AND whole IS NULL) AS rejected
    FROM ({_MAPPED_CELLS}) GROUP BY file_id, row_no
), with_status AS (
    SELECT *, CASE WHEN status_rule = 'active' THEN 'listed'
                   WHEN status_rule = 'column' THEN {normalized_status("status_cell")}
                   WHEN sold_price > 0 OR sold_date IS NOT NULL THEN 'sold'
                   ELSE 'listed' END AS status
    FROM fields JOIN ({EXPORT_FILE_ROUTES}) USING (file_id)
)
SELECT file_id, row_no, {_VALUES}, rejected FROM with_status"""

TEMPLATE_ROWS = f"""
WITH texts AS (
    SELECT file_id, row_no, {expand_template("cells[list_position(headers, '@')] AS @", LISTING_VALUES)}
    FROM ({EXPORT_RECORDS}) JOIN ({EXPORT_FILE_ROUTES}) USING (file_id) WHERE route = 'template'
)
SELECT * REPLACE ({expand_template(parse_strict_number("@") + " AS @", AMOUNT_COLUMNS)}, {expand_template(parse_whole_number("@") + " AS @", COUNT_COLUMNS)}),
       list_bool_or([{expand_template(f"{parse_strict_number('texts.@')} NOTNULL AND {parse_whole_number('texts.@')} ISNULL", COUNT_COLUMNS)}])
           AS rejected
FROM texts"""

_FILES = """
SELECT file_id, file_name, received_at, md5(content) AS file_hash,
       md5(content) IN (SELECT file_hash FROM import_ledger) AS known,
       first_value(file_id) OVER (PARTITION BY md5(content) ORDER BY received_at, file_id) AS first_id
FROM export_files"""


def _classify_records(records_sql: str) -> str:
    """Build SQL that labels each record's `fate`: rejected, inserted, or ignored as already stored or a duplicate."""
    return f"""
    SELECT *, CASE
        WHEN rejected THEN 'rejected'
        WHEN market_item_id IS NULL THEN 'inserted'
        WHEN EXISTS (FROM listings l WHERE l.market_item_id = r.market_item_id AND l.sku = r.sku) THEN 'stored'
        WHEN row_number() OVER (
            PARTITION BY rejected, market_item_id, sku ORDER BY received_at, file_id, row_no) > 1 THEN 'repeat'
        ELSE 'inserted' END AS fate
    FROM (SELECT * REPLACE (coalesce(sku, '') AS sku) FROM ({records_sql})) r"""


RECORD_OUTCOMES = _classify_records(f"""
    SELECT * FROM (
        FROM ({MARKETPLACE_ROWS})
        WHERE file_id IN (SELECT file_id FROM ({EXPORT_FILE_ROUTES}) WHERE route = 'marketplace')
        UNION ALL FROM ({TEMPLATE_ROWS})
    ) JOIN ({_FILES}) USING (file_id)
    WHERE NOT known AND first_id = file_id""")

IMPORT_EXPORTS = f"""
SELECT file_id, row_no,
       (SELECT greatest(max(id), 0) FROM listings) + row_number() OVER (ORDER BY received_at, file_id, row_no) AS id,
       {_VALUES}
FROM ({RECORD_OUTCOMES}) WHERE fate = 'inserted'"""

LISTINGS_AFTER_IMPORT = (
    f"FROM listings UNION ALL SELECT id, {_VALUES} FROM ({IMPORT_EXPORTS})"
)

SEED_EXPORTS_FORCED = f"""
WITH fates AS ({_classify_records(f"FROM ({MARKETPLACE_ROWS}) JOIN ({_FILES}) USING (file_id)")})
SELECT file_id, f.file_hash, count(fate) AS attempted, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate IN ('stored', 'repeat')) AS ignored,
       NOT f.known AND f.first_id = file_id AS ledger_added
FROM ({_FILES}) f LEFT JOIN fates USING (file_id) GROUP BY ALL"""

IMPORT_DRY_RUN = f"""
SELECT file_id, file_name, count(cells) AS records, count(*) FILTER (NOT m.rejected) AS would_import,
       count(*) FILTER (m.rejected) AS rejected
FROM export_files
LEFT JOIN ({EXPORT_RECORDS}) USING (file_id)
LEFT JOIN ({MARKETPLACE_ROWS}) m USING (file_id, row_no)
GROUP BY file_id, file_name"""

IMPORT_LEDGER_UPDATE = f"""
SELECT *, false AS is_new FROM import_ledger
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM import_ledger) + row_number() OVER (ORDER BY received_at, file_id),
       file_hash, file_name, '2026-01-01 00:00:00', true
FROM ({_FILES}) WHERE NOT known AND first_id = file_id"""

IMPORT_FILE_REPORT = f"""
WITH outcomes AS (
    SELECT file_id,
           CASE WHEN known THEN 'known' WHEN first_id <> file_id THEN 'copy'
                WHEN route = 'unmapped' THEN 'unmapped' ELSE 'imported' END AS outcome,
           CASE WHEN outcome = 'copy' THEN first_id END AS copy_of
    FROM ({_FILES}) JOIN ({EXPORT_FILE_ROUTES}) USING (file_id)
)
SELECT file_id, outcome, copy_of, count(fate) AS attempted, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'stored') AS ignored_stored,
       count(*) FILTER (fate = 'repeat') AS ignored_repeat
FROM outcomes LEFT JOIN ({RECORD_OUTCOMES}) USING (file_id) GROUP BY ALL"""

IMPORT_CONFLICTS = f"""
WITH firsts AS (FROM listings QUALIFY id = min(id) OVER (PARTITION BY market_item_id, sku))
SELECT file_id, row_no, l.id AS listing_id, list_filter(
    [{expand_template("if(r.@ NOTNULL AND r.@ IS DISTINCT FROM l.@, '@', NULL)", ("list_price", "quantity", "sold_price"))},
     {expand_template("if(r.@ NOTNULL AND r.@ IS DISTINCT FROM l.@, '@', NULL)", ("status", "title"))}],
    lambda name: name NOTNULL) AS fields
FROM ({RECORD_OUTCOMES}) r JOIN firsts l USING (market_item_id, sku)
WHERE fate = 'stored' AND len(fields) > 0"""

IMPORT_VALUE_LOSS = f"""
WITH checked AS (
    SELECT *, if(field IN ({quote_literals(DATE_COLUMNS)}), iso_day IS NULL, number IS NULL) AS is_lost
    FROM ({_MAPPED_CELLS})
    WHERE cell IS NOT NULL AND field IN ({quote_literals(_EXPORTED_AMOUNTS + _EXPORTED_COUNTS + DATE_COLUMNS)})
)
SELECT file_id, field, count(*) AS filled, count(*) FILTER (is_lost) AS lost,
       min(row_no) FILTER (is_lost) AS first_row_no, arg_min(cell, row_no) FILTER (is_lost) AS example
FROM checked GROUP BY file_id, field HAVING bool_or(is_lost)"""

IMPORT_RECOVERABLE_MONEY = f"""
SELECT file_id, field, count(*) AS cells, {money_sum("found")} AS amount
FROM (SELECT *, {parse_lenient_number("cell")} AS found FROM ({_MAPPED_CELLS}))
WHERE field IN ({quote_literals(_EXPORTED_AMOUNTS)}) AND number IS NULL AND found IS NOT NULL
GROUP BY file_id, field"""

IMPORT_QUARANTINE = f"""
SELECT file_id, row_no, file_name, file_hash,
       list_transform(cells, lambda cell: if(list_contains([{quote_literals(MISSING_TOKENS)}], cell), NULL, cell)) AS cells
FROM ({RECORD_OUTCOMES}) JOIN ({_LINES}) USING (file_id, row_no) WHERE fate = 'rejected'"""

MERGE_ORDER_EXPORTS = f"""
WITH sales AS (
    FROM ({MARKETPLACE_ROWS}) JOIN export_files USING (file_id)
    WHERE NOT rejected AND status = 'sold' AND sold_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY market_item_id, coalesce(sku, '') ORDER BY received_at DESC, file_id DESC, row_no DESC) = 1
)
SELECT l.id, s.file_id, s.row_no, s.sold_price, s.shipping_cost_buyer, s.buyer_username, s.order_id, s.sold_date
FROM listings l JOIN sales s ON l.market_item_id = s.market_item_id AND l.sku = coalesce(s.sku, '')
WHERE l.status = 'listed'"""
