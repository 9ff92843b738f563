"""DuckDB reference queries used to test the multi-stage jobs."""

from stallbook.functions.sql import (
    PROFIT_CENTS,
    expand_template,
    money_sum,
    quote_literals,
)
from stallbook.imports.layout import MISSING_TOKENS
from stallbook.imports.rows import AMOUNT_COLUMNS
from stallbook.imports.sql import LISTINGS_AFTER_IMPORT
from stallbook.listings.sql import NEEDS_REPAIR
from stallbook.schemas import LISTINGS, TEXT

_TEXT_COLUMNS = [
    name for name, data_type in LISTINGS.types().items() if data_type == TEXT
]

NIGHTLY_REFRESH = f"""
WITH kept AS (
    SELECT *, {NEEDS_REPAIR} AS was_repaired FROM ({LISTINGS_AFTER_IMPORT})
    QUALIFY id = min(id) OVER (PARTITION BY market_item_id, sku)
)
SELECT if(was_repaired, 'listed', status) AS status, count(*) AS listings,
       count(*) FILTER (id NOT IN (SELECT id FROM listings)) AS imported, count(*) FILTER (was_repaired) AS repaired,
       {money_sum("sold_price")} AS sold_price_total, {money_sum("net_profit")} AS net_profit
FROM kept GROUP BY 1"""

EXPORT_LISTINGS_CSV = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", _TEXT_COLUMNS)}), {PROFIT_CENTS} / 100 AS net_profit FROM listings"""

RESTORE_FROM_EXPORT = f"""
WITH cells AS (
    SELECT * REPLACE ({expand_template(f"if(@ IN ({quote_literals(MISSING_TOKENS)}), NULL, @) AS @", _TEXT_COLUMNS)},
                      {expand_template("if(isnan(@), NULL, @) AS @", AMOUNT_COLUMNS)})
    FROM listings
), survivors AS (
    FROM (SELECT * REPLACE (coalesce(sku, '') AS sku) FROM cells)
    QUALIFY market_item_id IS NULL OR id = max(id) OVER (PARTITION BY market_item_id, sku)
)
SELECT id AS former_id, * REPLACE (row_number() OVER (ORDER BY id DESC) AS id) FROM survivors"""
