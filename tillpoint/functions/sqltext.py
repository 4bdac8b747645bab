"""SQL text fragments (DuckDB dialect) for the reference queries that state a report's result.

The reference queries are plain SQL over the raw tables; these helpers keep
their shared pieces (null tokens, white space, exact rounding) in one place.
"""

from __future__ import annotations

from tillpoint.functions.text import NULL_TOKENS

#: Unicode white space as a RE2 character class (the same set Python's str.strip removes).
WS_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]"


def null_token_sql(col: str) -> str:
    """CASE expression turning empty text and null tokens into NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} = '' OR {col} IN ({tokens}) THEN NULL ELSE {col} END"


def strip_sql(col: str) -> str:
    """Remove surrounding Unicode white space."""
    return f"regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def div_round_sql(num: str, den: str, digits: int) -> str:
    """Exact ``num / den`` (integers) rounded half away from zero to ``digits`` decimals, as DOUBLE."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    scale = 10**digits
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {scale} END)")


def pence_sql(num: str) -> str:
    """A whole number of pence as pounds (DOUBLE)."""
    return f"(CAST(({num}) AS DOUBLE) / 100)"


#: Typed raw lines: null tokens applied, quantity and price as DOUBLE.
TYPED_LINES_SQL = f"""
typed AS (
  SELECT
    {null_token_sql('invoice')} AS invoice,
    {null_token_sql('stockcode')} AS stockcode,
    {null_token_sql('description')} AS description,
    CAST({null_token_sql('quantity')} AS DOUBLE) AS quantity,
    {null_token_sql('invoicedate')} AS invoicedate,
    CAST({null_token_sql('price')} AS DOUBLE) AS price,
    {null_token_sql('customer_id')} AS customer_id,
    {null_token_sql('country')} AS country
  FROM invoice_lines
)"""

#: Predicates of cleaning steps 2 to 6 (true when the row is removed), in order.
RULES_SQL = (
    ("cancelled", "coalesce(starts_with(invoice, 'C'), false)"),
    ("missing_customer", "customer_id IS NULL"),
    ("blank_description", f"(description IS NULL OR {strip_sql('description')} = '')"),
    ("non_positive_quantity", "NOT coalesce(quantity > 0 AND NOT isnan(quantity), false)"),
    ("non_positive_price", "NOT coalesce(price > 0 AND NOT isnan(price), false)"),
)

#: Clean fact lines (the ten cleaning steps) as CTE ``clean``; needs ``typed``.
CLEAN_LINES_SQL = TYPED_LINES_SQL + f""",
kept AS (
  SELECT DISTINCT * FROM typed
  WHERE {' AND '.join('NOT (' + p + ')' for _, p in RULES_SQL)}
),
clean AS (
  SELECT invoice, stockcode, description,
    CAST(trunc(quantity) AS BIGINT) AS quantity,
    CAST(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoicedate,
    price,
    regexp_replace({strip_sql('customer_id')}, '\\.0$', '') AS customer_id,
    country,
    CAST(trunc(quantity) AS BIGINT) * price AS line_revenue,
    CAST(year(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_year,
    CAST(month(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_month,
    CAST(trunc(quantity) AS BIGINT) * CAST(round(price * 100) AS BIGINT) AS pence
  FROM kept
)"""
