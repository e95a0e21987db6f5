"""DuckDB reference queries for the analyses in ``articles``."""

from patronage.plans.values_sql import IS_SALE, QUANTITY, RECENCY, UNIT_PRICE

BASKET_RULES = f"""
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE stock_code IS NOT NULL AND {IS_SALE}
), occurrences (items, invoice_no, total) AS (
    SELECT CAST([] AS VARCHAR[]), invoice_no, count(*) OVER () FROM contents GROUP BY invoice_no
    UNION ALL
    SELECT list_append(items, stock_code), invoice_no, total
    FROM occurrences JOIN contents USING (invoice_no)
    WHERE len(items) = 0 OR stock_code > items[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY items, stock_code) >= greatest(10000, total)
), sets AS MATERIALIZED (
    SELECT items, total, count(*) AS baskets FROM occurrences GROUP BY items, total
), splits AS (
    SELECT [item FOR item IN items IF item != consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
)
SELECT antecedent, consequent, splits.baskets, splits.baskets / given.baskets AS confidence,
       confidence * alone.total / alone.baskets AS lift
FROM splits JOIN sets given ON given.items = antecedent JOIN sets alone ON alone.items = [consequent]
WHERE 4 * splits.baskets >= given.baskets
"""

# A sale's remaining units are those below the minimum running balance from that sale onwards.
MEASURES_NET_OF_RETURNS = f"""
WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY recency, units < 0, invoice_no, price) AS move
    FROM (
        SELECT customer_id, stock_code, invoice_no, {RECENCY} AS recency, {QUANTITY} AS units,
               coalesce({UNIT_PRICE}, 0) AS price
        FROM invoice_lines
    )
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND recency IS NOT NULL AND abs(units) < 50000
), balances AS (
    SELECT *, sum(units) OVER (PARTITION BY customer_id, stock_code ORDER BY move) AS balance FROM usable
), kept AS (
    SELECT *, min(balance) OVER (PARTITION BY customer_id, stock_code ORDER BY move DESC) - balance + units AS remaining
    FROM balances
)
SELECT customer_id, max(recency) AS recency, count(DISTINCT invoice_no) AS frequency,
       sum(CAST(remaining AS DECIMAL(20, 0)) * price) AS monetary
FROM kept
WHERE remaining > 0
GROUP BY customer_id
"""
