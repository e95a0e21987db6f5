"""DuckDB expressions and subqueries shared by the other SQL modules."""

QUANTITY = r"""CASE WHEN regexp_full_match(quantity, ' *[+-]?\d{1,9} *')
                    THEN TRY_CAST(trim(quantity, ' ') AS INT) END"""
UNIT_PRICE = r"""CASE WHEN regexp_full_match(unit_price, ' *[+-]?\d{1,9}(\.\d{1,3})? *')
                      THEN TRY_CAST(trim(unit_price, ' ') AS DECIMAL(12, 3)) END"""


def _parse_timestamp_sql(
    date_pattern: str, year_expansion: tuple[str, str], date_format: str
) -> str:
    """Build an expression that parses ``invoice_date`` as a timestamp if its date part matches ``date_pattern``.

    ``year_expansion`` is a regex (pattern, replacement) pair that expands two-digit years before parsing.
    """
    pattern, replacement = year_expansion
    return rf"""CASE WHEN regexp_full_match(invoice_date, ' *{date_pattern} ([01]?\d|2[0-3]):[0-5]\d *')
        THEN try_strptime(regexp_replace(trim(invoice_date, ' '), '{pattern}', '{replacement}'), '{date_format} %H:%M')
    END"""


_YEAR_LAST_PATTERNS = (r"\d\d?/\d\d?/(19|20)?\d\d", (r"/(\d\d) ", r"/20\1 "))
INVOICED_AT = _parse_timestamp_sql(*_YEAR_LAST_PATTERNS, "%d/%m/%Y")
MONTH_FIRST_TIME = _parse_timestamp_sql(*_YEAR_LAST_PATTERNS, "%m/%d/%Y")
YEAR_FIRST_TIME = _parse_timestamp_sql(
    r"(19|20)?\d\d/\d\d?/\d\d?", (r"^(\d\d)/", r"20\1/"), "%Y/%m/%d"
)

AMOUNT = f"CAST({QUANTITY} AS DECIMAL(20, 0)) * CAST({UNIT_PRICE} AS DECIMAL(18, 3))"
RECENCY = f"date_diff('second', TIMESTAMP '2010-01-12 08:26:00', {INVOICED_AT})"
IS_SALE = f"({QUANTITY}) BETWEEN 0 AND 49999"

INVOICE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM invoice_feed)"
LINES_WITH_FEED = f"""(
    SELECT {INVOICE_COLUMNS}, true AS is_stored FROM invoice_lines
    UNION ALL
    SELECT {INVOICE_COLUMNS}, false FROM {DISTINCT_MESSAGES}
)"""

IS_DECIDED = "decision IN ('yes', 'no')"
LABEL = "CAST(decision = 'yes' AS INT)"
MONTH_NUMBER = """list_position(
    ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], contact_month)"""
RECODED_MONTH = f"coalesce(CAST({MONTH_NUMBER} AS VARCHAR), contact_month)"


def purchases_sql(relation: str) -> str:
    """Build a subquery of the purchases in ``relation``, with ``invoiced_at``, ``recency`` and non-null ``amount``."""
    return f"""(
        SELECT *, {INVOICED_AT} AS invoiced_at, {RECENCY} AS recency, coalesce({AMOUNT}, 0) AS amount
        FROM {relation}
        WHERE customer_id IS NOT NULL AND {IS_SALE} AND {INVOICED_AT} IS NOT NULL
    )"""


def rfm_sql(relation: str) -> str:
    """Build a subquery that computes recency, frequency and monetary value for each customer in ``relation``."""
    return f"""(
        SELECT customer_id, max(recency) AS recency, count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
        FROM {purchases_sql(relation)}
        GROUP BY customer_id
    )"""


def standard_segments_sql(rfm_relation: str) -> str:
    """Build a subquery that adds the standard model's ``segment`` and centroid ``distance`` to ``rfm_relation``."""
    return f"""(
        SELECT * EXCLUDE (distances), list_position(distances, list_min(distances)) - 1 AS segment,
               list_min(distances) AS distance
        FROM (
            SELECT *, [sqrt((recency / 2e7 - c[1]) ** 2 + (frequency / 5e0 - c[2]) ** 2 + (monetary / 2e3 - c[3]) ** 2)
                       FOR c IN [[1e0, 0.5, 0.2], [2.5, 1, 0.5], [3, 4, 4]]] AS distances
            FROM {rfm_relation}
        )
    )"""
