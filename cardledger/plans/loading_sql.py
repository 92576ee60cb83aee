"""Reference SQL (DuckDB) for loading, typing and keyed updates."""


def money_text_of(x: str) -> str:
    """Printed number to cents, half away from zero; null when not finite."""
    d = f"trim({x})"
    return f"""round(coalesce(try_cast({d} AS DECIMAL(38,18)),
        CASE WHEN isfinite(try_cast({d} AS DOUBLE)) THEN try_cast({d} AS DOUBLE)::DECIMAL(38,18) END), 2)::DECIMAL(18,2)"""


def int_text_of(x: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN try_cast(trim({x}) AS {t}) END"


BLANK_FIELDS_TO_NULL_SQL = """
SELECT customer_id, nullif(name, '') AS name, nullif(phone_number, '') AS phone_number,
       nullif(address, '') AS address, nullif(email, '') AS email, credit_score, annual_income
FROM customers
"""

CARD_UPDATES_TYPED_SQL = f"""
SELECT {int_text_of('card_id')} AS card_id, {int_text_of('customer_id')} AS customer_id,
       {int_text_of('card_type_id', 'INTEGER')} AS card_type_id, card_number, expiration_date,
       {money_text_of('credit_limit')} AS credit_limit, {money_text_of('current_balance')} AS current_balance,
       try_strptime(trim(issue_date), '%Y-%m-%d')::DATE AS issue_date,
       (credit_limit IS NOT NULL AND {money_text_of('credit_limit')} IS NULL)
         OR (current_balance IS NOT NULL AND {money_text_of('current_balance')} IS NULL) AS bad_value
FROM (SELECT DISTINCT * FROM card_updates) u
"""

CUSTOMER_UPDATES_TYPED_SQL = f"""
SELECT {int_text_of('customer_id')} AS customer_id, name, phone_number, address, email,
       {int_text_of('credit_score', 'INTEGER')} AS credit_score, {money_text_of('annual_income')} AS annual_income,
       (credit_score IS NOT NULL AND {int_text_of('credit_score', 'INTEGER')} IS NULL)
         OR (annual_income IS NOT NULL AND {money_text_of('annual_income')} IS NULL) AS bad_value
FROM (SELECT DISTINCT * FROM customer_updates) u
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM customers"

LEDGER_EXPORT_SQL = """
SELECT transaction_id, card_id, merchant_name, "timestamp", amount, location, transaction_type,
       related_transaction_id, CASE WHEN status = 'pending' THEN 'approved' ELSE status END AS status,
       pending_balance
FROM ledger
"""

LOAD_MASTER_DATA_SQL = """
SELECT 'customers' AS table_name, count(*) AS rows_loaded FROM customers
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'credit_card_types', count(*) FROM credit_card_types
"""

CARD_UPDATE_ROWS_SQL = f"""
SELECT DISTINCT {int_text_of('card_id')} AS card_id, {money_text_of('current_balance')} AS current_balance,
       {money_text_of('credit_limit')} AS credit_limit
FROM card_updates
WHERE NOT ((credit_limit IS NOT NULL AND {money_text_of('credit_limit')} IS NULL)
        OR (current_balance IS NOT NULL AND {money_text_of('current_balance')} IS NULL))
"""

UPDATE_CARDS_SQL = f"""
SELECT c.card_id, c.customer_id, c.card_type_id, c.card_number, c.expiration_date,
       CASE WHEN u.card_id IS NOT NULL THEN u.credit_limit ELSE c.credit_limit END AS credit_limit,
       CASE WHEN u.card_id IS NOT NULL THEN u.current_balance ELSE c.current_balance END AS current_balance,
       c.issue_date
FROM cards c LEFT JOIN ({CARD_UPDATE_ROWS_SQL}) u ON u.card_id = c.card_id
"""

CUSTOMER_UPDATE_ROWS_SQL = f"""
SELECT DISTINCT {int_text_of('customer_id')} AS customer_id, {int_text_of('credit_score', 'INTEGER')} AS credit_score
FROM customer_updates
WHERE credit_score IS NULL OR {int_text_of('credit_score', 'INTEGER')} IS NOT NULL
"""

UPDATE_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.name, c.phone_number, c.address, c.email,
       CASE WHEN u.customer_id IS NOT NULL THEN u.credit_score ELSE c.credit_score END AS credit_score,
       c.annual_income
FROM customers c LEFT JOIN ({CUSTOMER_UPDATE_ROWS_SQL}) u ON u.customer_id = c.customer_id
"""

SERVING_JOB_SQL = f"""
SELECT 'cards' AS table_name,
       count(*) FILTER (WHERE c.card_id IS NOT NULL) AS keys_matched,
       count(*) FILTER (WHERE c.card_id IS NULL) AS keys_ignored
FROM (SELECT DISTINCT {int_text_of('card_id')} AS id, CASE WHEN {int_text_of('card_id')} IS NULL THEN trim(card_id) END AS text
      FROM card_updates WHERE card_id IS NOT NULL) u
LEFT JOIN cards c ON c.card_id = u.id
UNION ALL
SELECT 'customers',
       count(*) FILTER (WHERE c.customer_id IS NOT NULL),
       count(*) FILTER (WHERE c.customer_id IS NULL)
FROM (SELECT DISTINCT {int_text_of('customer_id')} AS id, CASE WHEN {int_text_of('customer_id')} IS NULL THEN trim(customer_id) END AS text
      FROM customer_updates WHERE customer_id IS NOT NULL) u
LEFT JOIN customers c ON c.customer_id = u.id
"""

SKIPPED_EXPORT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT 'cards' AS table_name, u.card_id AS export_id,
         CASE WHEN {int_text_of('u.card_id')} IS NULL THEN 'bad_id' WHEN c.card_id IS NULL THEN 'unknown_id'
              WHEN (u.credit_limit IS NOT NULL AND {money_text_of('u.credit_limit')} IS NULL)
                OR (u.current_balance IS NOT NULL AND {money_text_of('u.current_balance')} IS NULL) THEN 'bad_value' END AS reason
  FROM (SELECT DISTINCT * FROM card_updates) u LEFT JOIN cards c ON c.card_id = {int_text_of('u.card_id')}
  UNION ALL
  SELECT 'customers', u.customer_id,
         CASE WHEN {int_text_of('u.customer_id')} IS NULL THEN 'bad_id' WHEN c.customer_id IS NULL THEN 'unknown_id'
              WHEN u.credit_score IS NOT NULL AND {int_text_of('u.credit_score', 'INTEGER')} IS NULL THEN 'bad_value' END
  FROM (SELECT DISTINCT * FROM customer_updates) u LEFT JOIN customers c ON c.customer_id = {int_text_of('u.customer_id')}
) s WHERE reason IS NOT NULL
"""

SERVING_CHANGE_LOG_SQL = f"""
SELECT * FROM (
  SELECT 'cards' AS table_name, o.card_id AS id, 'credit_limit' AS column_name,
         o.credit_limit::VARCHAR AS old_value, n.credit_limit::VARCHAR AS new_value
  FROM cards o JOIN ({UPDATE_CARDS_SQL}) n ON n.card_id = o.card_id
  UNION ALL
  SELECT 'cards', o.card_id, 'current_balance', o.current_balance::VARCHAR, n.current_balance::VARCHAR
  FROM cards o JOIN ({UPDATE_CARDS_SQL}) n ON n.card_id = o.card_id
  UNION ALL
  SELECT 'customers', o.customer_id, 'credit_score', o.credit_score::VARCHAR, n.credit_score::VARCHAR
  FROM customers o JOIN ({UPDATE_CUSTOMERS_SQL}) n ON n.customer_id = o.customer_id
) c WHERE old_value IS DISTINCT FROM new_value
"""

_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]+"
MERCHANT_MASTER_SQL = rf"""
WITH named AS (
  SELECT merchant_name, card_id,
         nullif(trim(regexp_replace(regexp_replace(merchant_name, '#[0-9].*', '', 's'), '{_SPACE}', ' ', 'g')), '') AS name
  FROM (SELECT merchant_name, card_id FROM transactions UNION ALL SELECT merchant_name, card_id FROM ledger) t
),
spelled AS (
  SELECT lower(name) AS merchant_key, name, row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) AS place
  FROM named WHERE name IS NOT NULL GROUP BY name
)
SELECT lower(n.name) AS merchant_key, any_value(s.name) AS name, count(DISTINCT merchant_name) AS spellings, count(*) AS rows,
       count(DISTINCT card_id) AS cards
FROM named n JOIN spelled s ON s.merchant_key = lower(n.name) AND s.place = 1 GROUP BY 1
"""
