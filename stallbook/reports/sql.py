"""DuckDB reference queries used to test the exact (non-approximate) reports."""

from stallbook.functions.sql import (
    PROFIT_CENTS,
    to_cents,
    expand_template,
    parse_iso_date,
    money_sum,
    trim_whitespace,
)

SALES = f"""
SELECT *, {parse_iso_date("sold_date")} AS sale_day, strftime(sale_day, '%Y-%m') AS sale_month,
       nullif(lower({trim_whitespace("buyer_username")}), '') AS buyer
FROM listings WHERE status = 'sold'"""

LEVEL = "['detail', 'category', 'month', 'total'][grouping(category, sale_month) + 1] AS level"

_FILTERS = {
    "all": "true",
    "default": "status IN ('listed', 'draft')",
    "home": "status IN ('listed', 'sold') AND category ILIKE '%home%'",
}

DASHBOARD_KPIS = "\nUNION ALL".join(f"""
    SELECT '{name}' AS filter_name, count(*) AS matched, count(*) FILTER (status = 'listed') AS active_listings,
           count(*) FILTER (status = 'sold') AS sold, {money_sum("sold_price", "status = 'sold'")} AS gross_sales,
           {money_sum("net_profit", "status = 'sold'")} AS net_profit,
           {expand_template("format('${:,.2f}', @) AS @_text", ("gross_sales", "net_profit"))}
    FROM listings WHERE {condition}""" for name, condition in _FILTERS.items())

PROFIT_BY_CATEGORY_MONTH = f"""
SELECT {LEVEL}, category, sale_month, count(*) AS sold, {money_sum("sold_price")} AS gross_sales,
       {money_sum("market_fees")} AS market_fees, {money_sum("cost_of_goods")} AS cost_of_goods,
       {money_sum("net_profit")} AS net_profit
FROM ({SALES}) GROUP BY CUBE (category, sale_month)"""

DAILY_SALES_TREND = f"""
WITH sales AS ({SALES}), calendar AS (
    SELECT category, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM sales GROUP BY category
), daily AS (
    SELECT c.category, c.sale_day, count(id) AS sold, sum({to_cents("sold_price")}) AS gross,
           sum({PROFIT_CENTS}) AS profit
    FROM calendar c LEFT JOIN sales s ON c.category IS NOT DISTINCT FROM s.category AND c.sale_day = s.sale_day
    GROUP BY ALL
)
SELECT category, sale_day, sold, gross / 100 AS gross_sales, profit / 100 AS net_profit,
       sum(gross) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING) / 100 AS gross_sales_30d,
       sum(profit) OVER by_day / 100 AS net_profit_to_date
FROM daily WINDOW by_day AS (PARTITION BY category ORDER BY sale_day)"""

TOP_SKUS_BY_PROFIT = f"""
WITH totals AS (
    SELECT category, sku, count(*) AS sold, {money_sum("sold_price")} AS gross_sales,
           {money_sum("net_profit")} AS net_profit
    FROM ({SALES}) WHERE sku <> '' GROUP BY category, sku
)
SELECT category, sku, row_number() OVER (PARTITION BY category ORDER BY net_profit DESC, sku)::INT AS place,
       sold, gross_sales, net_profit
FROM totals QUALIFY place <= 10"""

ORDER_TOTALS = f"""
SELECT order_id, count(*) AS listings, arg_min(nullif(buyer_username, ''), id) AS buyer_username,
       min(sale_day) AS order_day, {money_sum("sold_price")} AS gross_sales,
       {money_sum("shipping_cost_buyer")} AS shipping_charged, {money_sum("tax_collected")} AS tax_collected,
       {money_sum("net_profit")} AS net_profit
FROM ({SALES}) WHERE order_id <> '' GROUP BY order_id"""

BUYER_COHORTS = f"""
WITH dated AS (
    SELECT *, min(sale_day) OVER (PARTITION BY buyer) AS first_day
    FROM ({SALES}) WHERE buyer NOTNULL AND sale_day NOTNULL
), cells AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, sale_day)::INT AS months_later,
           count(DISTINCT buyer) AS buyers, count(*) AS sold, {money_sum("sold_price")} AS gross_sales
    FROM dated GROUP BY cohort_month, months_later
)
SELECT c.*, c.buyers / f.buyers AS retention FROM cells c JOIN cells f USING (cohort_month) WHERE f.months_later = 0"""

_DATED = f"""
SELECT *, {parse_iso_date("list_date")} AS listed_on, if(status = 'sold', {parse_iso_date("sold_date")}, NULL) AS sold_on
FROM listings"""

SELL_THROUGH = f"""
SELECT category, condition, {expand_template("count(*) FILTER (status = '@') AS @", ("listed", "sold", "returned", "archived"))},
       sold / nullif(listed + sold + returned + archived, 0) AS sell_through,
       returned / nullif(sold + returned, 0) AS return_rate,
       median(sold_on - listed_on) FILTER (sold_on >= listed_on) AS median_days
FROM ({_DATED}) GROUP BY category, condition"""

STOCK_AGING = f"""
SELECT category,
       CASE WHEN age > 365 THEN 'over 365' WHEN age > 180 THEN '181-365' WHEN age > 90 THEN '91-180'
            WHEN age > 30 THEN '31-90' WHEN age >= 0 THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS listings, sum(coalesce(quantity, 0))::BIGINT AS units,
       {money_sum("list_price")} AS asking_total, {money_sum("cost_of_goods")} AS cost_total
FROM (SELECT *, DATE '2025-11-01' - listed_on AS age FROM ({_DATED}) WHERE status = 'listed')
GROUP BY category, age_band"""

OPEN_LISTINGS_PER_DAY = f"""
WITH spans AS (FROM ({_DATED}) WHERE listed_on <= DATE '2025-11-01' AND (status = 'listed' OR sold_on >= listed_on)),
calendar AS (
    SELECT category, unnest(generate_series(min(listed_on), DATE '2025-11-01', INTERVAL 1 DAY))::DATE AS stock_day
    FROM spans GROUP BY category
)
SELECT c.category, stock_day, count(*) FILTER (listed_on = stock_day) AS opened,
       count(*) FILTER (sold_on = stock_day) AS closed,
       count(*) FILTER (listed_on <= stock_day AND coalesce(sold_on > stock_day, true)) AS open_at_end
FROM calendar c JOIN spans s ON c.category IS NOT DISTINCT FROM s.category GROUP BY ALL"""
