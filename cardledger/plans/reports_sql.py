"""Reference SQL (DuckDB) for the reports."""

from .authorization_sql import zip_of

# UTC instant of a transaction timestamp in one of its three text forms.
EVENT_TIME_SQL = """coalesce(
  try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'),
  try_strptime("timestamp", '%m/%d/%Y %H:%M'))"""

MERCHANT_DECLINE_RATES_SQL = """
SELECT merchant_name, count(*) AS rows, count(*) FILTER (WHERE status = 'declined') AS declined,
       (count(*) FILTER (WHERE status = 'declined'))::DOUBLE / count(*) AS decline_rate
FROM ledger GROUP BY merchant_name
"""

CARD_ACTIVITY_SUMMARY_SQL = """
SELECT card_id, count(*) AS rows,
       count(*) FILTER (WHERE status IN ('pending', 'approved')) AS accepted_rows,
       count(*) FILTER (WHERE status = 'declined') AS declined_rows,
       coalesce(sum(amount) FILTER (WHERE status IN ('pending', 'approved')), 0)::DECIMAL(18,2) AS accepted_amount,
       max(transaction_id) AS last_transaction_id
FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id
"""

CUSTOMER_STATEMENT_SQL = """
WITH acc AS (
  SELECT l.card_id, l.amount FROM ledger l
  WHERE l.status IN ('pending', 'approved') AND l.card_id IS NOT NULL
),
opening AS (SELECT customer_id, coalesce(sum(current_balance), 0) AS ob FROM cards GROUP BY customer_id),
moves AS (
  SELECT c.customer_id,
         coalesce(sum(a.amount) FILTER (WHERE a.amount > 0), 0) AS charges,
         coalesce(sum(a.amount) FILTER (WHERE a.amount < 0), 0) AS credits,
         count(a.card_id) AS accepted_rows
  FROM cards c LEFT JOIN acc a ON a.card_id = c.card_id GROUP BY c.customer_id
)
SELECT cu.customer_id, o.ob::DECIMAL(18,2) AS opening_balance, m.charges::DECIMAL(18,2) AS charges,
       m.credits::DECIMAL(18,2) AS credits, (o.ob + m.charges + m.credits)::DECIMAL(18,2) AS closing_balance,
       m.accepted_rows
FROM customers cu JOIN opening o ON o.customer_id = cu.customer_id JOIN moves m ON m.customer_id = cu.customer_id
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS copies, max(card_id) AS card_id, max(amount) AS amount,
       (max(amount) * count(*))::DECIMAL(18,2) AS total_charged
FROM transactions GROUP BY transaction_id HAVING count(*) > 1
"""

REFUND_LINK_CHECK_SQL = """
WITH s AS (
  SELECT DISTINCT transaction_id, card_id, amount, related_transaction_id FROM transactions
  WHERE transaction_type IN ('refund', 'cancellation')
),
o AS (SELECT DISTINCT transaction_id, card_id, amount FROM transactions),
j AS (
  SELECT s.transaction_id, s.related_transaction_id,
         CASE WHEN s.related_transaction_id IS NULL THEN 'missing_link'
              WHEN o.transaction_id IS NULL THEN 'unknown_original'
              WHEN NOT coalesce(o.card_id = s.card_id, false) THEN 'other_card'
              WHEN s.related_transaction_id >= s.transaction_id THEN 'not_earlier'
              WHEN abs(s.amount) > abs(o.amount) THEN 'exceeds_original' END AS problem
  FROM s LEFT JOIN o ON o.transaction_id = s.related_transaction_id
)
SELECT * FROM j WHERE problem IS NOT NULL
"""

ORPHAN_RECORDS_SQL = """
SELECT 'cards_customer' AS relation, count(*) AS rows, count(DISTINCT customer_id) AS distinct_ids
FROM cards WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR customer_id IS NULL
UNION ALL
SELECT 'transactions_card', count(*), count(DISTINCT card_id) FROM transactions
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards)
UNION ALL
SELECT 'ledger_card', count(*), count(DISTINCT card_id) FROM ledger
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards)
UNION ALL
SELECT 'cards_card_type', count(*), count(DISTINCT card_type_id) FROM cards
WHERE card_type_id IS NOT NULL AND card_type_id NOT IN (SELECT card_type_id FROM credit_card_types)
"""

CARD_TYPE_COMPLIANCE_SQL = """
SELECT * FROM (
  SELECT c.card_id, c.card_type_id,
         CASE WHEN t.card_type_id IS NULL THEN 'unknown_type'
              WHEN cu.customer_id IS NULL THEN 'unknown_customer'
              WHEN cu.credit_score IS NOT NULL
                   AND NOT (cu.credit_score BETWEEN t.credit_score_min AND t.credit_score_max) THEN 'score_out_of_range'
              WHEN c.credit_limit IS NOT NULL
                   AND NOT (c.credit_limit BETWEEN t.credit_limit_min AND t.credit_limit_max) THEN 'limit_out_of_range'
         END AS problem
  FROM cards c LEFT JOIN credit_card_types t ON t.card_type_id = c.card_type_id
  LEFT JOIN customers cu ON cu.customer_id = c.customer_id
) x WHERE problem IS NOT NULL
"""

CARD_TYPE_PORTFOLIO_SQL = """
WITH p AS (
  SELECT card_type_id, count(*) AS cards, coalesce(sum(credit_limit), 0) AS tl, coalesce(sum(current_balance), 0) AS tb
  FROM cards GROUP BY card_type_id
)
SELECT coalesce(p.card_type_id, t.card_type_id) AS card_type_id, t.name AS type_name,
       coalesce(p.cards, 0) AS cards, coalesce(p.tl, 0)::DECIMAL(18,2) AS total_limit,
       coalesce(p.tb, 0)::DECIMAL(18,2) AS total_balance,
       (t.annual_fee * coalesce(p.cards, 0))::DECIMAL(18,2) AS annual_fees
FROM p FULL OUTER JOIN credit_card_types t ON t.card_type_id = p.card_type_id
"""

DAILY_AUTHORIZATION_VOLUME_SQL = f"""
SELECT ({EVENT_TIME_SQL})::DATE AS day, status, count(*) AS rows,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_total
FROM ledger GROUP BY 1, 2
"""

OVER_LIMIT_CARDS_SQL = """
SELECT card_id, customer_id, credit_limit, current_balance, (current_balance - credit_limit)::DECIMAL(18,2) AS excess
FROM cards WHERE current_balance > credit_limit
"""

LEDGER_BALANCE_BREAKS_SQL = """
WITH acc AS (
  SELECT DISTINCT * FROM ledger
  WHERE status IN ('pending', 'approved') AND card_id IS NOT NULL AND amount IS NOT NULL
),
o AS (
  SELECT a.*, c.current_balance AS opening,
         row_number() OVER (PARTITION BY a.card_id ORDER BY a.transaction_id, a.pending_balance NULLS FIRST) AS rn,
         lag(a.pending_balance) OVER (PARTITION BY a.card_id ORDER BY a.transaction_id, a.pending_balance NULLS FIRST) AS prev
  FROM acc a LEFT JOIN cards c ON c.card_id = a.card_id
)
SELECT transaction_id, card_id,
       ((CASE WHEN rn = 1 THEN coalesce(opening, 0) ELSE prev END) + amount)::DECIMAL(18,2) AS expected,
       pending_balance
FROM o
WHERE pending_balance IS NULL
   OR ((CASE WHEN rn = 1 THEN coalesce(opening, 0) ELSE prev END) + amount) IS DISTINCT FROM pending_balance
"""

EXPIRED_CARD_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT card_id, expiration_date,
         last_day(make_date(2000 + CAST(split_part(expiration_date, '/', 2) AS INT),
                            CAST(split_part(expiration_date, '/', 1) AS INT), 1)) AS valid_to
  FROM cards
  WHERE regexp_full_match(expiration_date, '[0-9]{{1,2}}/[0-9]{{2}}')
    AND CAST(split_part(expiration_date, '/', 1) AS INT) BETWEEN 1 AND 12
)
SELECT t.card_id, c.expiration_date, count(*) AS rows, sum(t.amount)::DECIMAL(18,2) AS amount_total
FROM transactions t JOIN c ON c.card_id = t.card_id
WHERE ({EVENT_TIME_SQL})::DATE > c.valid_to
GROUP BY t.card_id, c.expiration_date
"""

TOP_MERCHANTS_BY_SPEND_SQL = """
SELECT (row_number() OVER (ORDER BY spend DESC NULLS LAST, merchant_name))::INT AS rank, merchant_name, spend, rows
FROM (
  SELECT merchant_name, coalesce(sum(amount), 0)::DECIMAL(18,2) AS spend, count(*) AS rows
  FROM ledger WHERE status IN ('pending', 'approved') AND merchant_name IS NOT NULL GROUP BY merchant_name
) s
ORDER BY spend DESC NULLS LAST, merchant_name LIMIT 20
"""

TOP_CARDS_BY_ACTIVITY_SQL = """
SELECT (row_number() OVER (ORDER BY rows DESC, card_id))::INT AS rank, card_id, rows,
       rows::DOUBLE / (SELECT count(*) FROM transactions) AS share
FROM (SELECT card_id, count(*) AS rows FROM transactions WHERE card_id IS NOT NULL GROUP BY card_id) s
ORDER BY rows DESC, card_id LIMIT 10
"""

CUSTOMERS_WITHOUT_ZIP_SQL = f"""
SELECT customer_id, reason FROM (
  SELECT customer_id,
         CASE WHEN address IS NULL THEN 'null_address'
              WHEN regexp_full_match(address, '\\s*') THEN 'blank_address'
              WHEN {zip_of('address')} IS NULL THEN 'no_zip' END AS reason
  FROM customers
) x WHERE reason IS NOT NULL
"""

TRANSACTION_TYPE_PROFILE_SQL = """
SELECT transaction_type, count(*) AS rows, count(*) FILTER (WHERE amount < 0) AS negative_rows,
       coalesce(transaction_type IN ('refund', 'cancellation'), false) AS exempt
FROM transactions GROUP BY transaction_type
"""

PENDING_EXPOSURE_SQL = """
SELECT p.card_id, p.pending_rows, p.pending_amount::DECIMAL(18,2) AS pending_amount, c.credit_limit,
       (c.credit_limit - coalesce(c.current_balance, 0) - p.pending_amount)::DECIMAL(18,2) AS headroom
FROM (SELECT card_id, count(*) AS pending_rows, coalesce(sum(amount), 0) AS pending_amount
      FROM ledger WHERE status = 'pending' AND card_id IS NOT NULL GROUP BY card_id) p
LEFT JOIN cards c ON c.card_id = p.card_id
"""

MASTER_DATA_VALIDATION_SQL = """
SELECT 'customers' AS table_name, customer_id AS record_id, 'missing_address' AS problem FROM customers
WHERE address IS NULL OR regexp_full_match(address, '\\s*')
UNION ALL SELECT 'customers', customer_id, 'bad_phone' FROM customers
WHERE phone_number <> '' AND NOT regexp_full_match(phone_number, '[0-9]{3}-[0-9]{3}-[0-9]{4}')
UNION ALL SELECT 'customers', customer_id, 'bad_email' FROM customers
WHERE email <> '' AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')
UNION ALL SELECT 'customers', customer_id, 'score_out_of_range' FROM customers
WHERE credit_score NOT BETWEEN 300 AND 850
UNION ALL SELECT 'cards', card_id, 'bad_card_number' FROM cards
WHERE NOT coalesce(regexp_full_match(card_number, '[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}'), false)
UNION ALL SELECT 'cards', card_id, 'bad_expiration' FROM cards
WHERE NOT coalesce(regexp_full_match(expiration_date, '(0[1-9]|1[0-2])/[0-9]{2}'), false)
UNION ALL SELECT 'cards', card_id, 'missing_limit' FROM cards WHERE credit_limit IS NULL
UNION ALL SELECT 'cards', card_id, 'missing_balance' FROM cards WHERE current_balance IS NULL
"""

# One row for each card and day of the month.
AVERAGE_DAILY_BALANCES_SQL = f"""
WITH l AS (
  SELECT card_id, amount, ({EVENT_TIME_SQL})::DATE AS day FROM ledger
  WHERE status IN ('pending', 'approved') AND amount IS NOT NULL
),
sums AS (SELECT card_id, day, sum(amount) AS amount FROM l WHERE day IS NOT NULL GROUP BY 1, 2),
ends AS (
  SELECT c.card_id, d.day, coalesce(any_value(c.current_balance), 0) + coalesce(sum(s.amount), 0) AS balance
  FROM cards c CROSS JOIN (SELECT unnest(range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS day) d
  LEFT JOIN sums s ON s.card_id = c.card_id AND s.day <= d.day
  GROUP BY 1, 2
)
SELECT e.card_id, round(sum(balance)::DECIMAL(38,6) / 31, 2)::DECIMAL(18,2) AS average_balance,
       max(balance)::DECIMAL(18,2) AS highest_balance,
       coalesce(any_value(u.amount), 0)::DECIMAL(18,2) AS undated_amount
FROM ends e LEFT JOIN (SELECT card_id, sum(amount) AS amount FROM l WHERE day IS NULL GROUP BY 1) u ON u.card_id = e.card_id
GROUP BY e.card_id
"""

CARD_BILLING_SQL = """
WITH s AS (
  SELECT card_id, sum(amount) AS spend FROM ledger
  WHERE status IN ('pending', 'approved') AND transaction_type IN ('purchase', 'refund', 'cancellation') GROUP BY 1
)
SELECT c.card_id, c.card_type_id, coalesce(s.spend, 0)::DECIMAL(18,2) AS earning_spend,
       coalesce(s.spend, 0)::DOUBLE * t.rewards_rate AS rewards,
       CASE WHEN t.card_type_id IS NULL THEN NULL
            WHEN month(c.issue_date) = 3 AND year(c.issue_date) < 2026 THEN t.annual_fee ELSE 0 END::DECIMAL(18,2) AS annual_fee
FROM cards c LEFT JOIN s ON s.card_id = c.card_id LEFT JOIN credit_card_types t ON t.card_type_id = c.card_type_id
"""

RAPID_LOCATION_CHANGES_SQL = f"""
WITH t AS (
  SELECT DISTINCT transaction_id, card_id, {EVENT_TIME_SQL} AS time, substr({zip_of('location')}, 1, 1) AS region FROM transactions
),
p AS (
  SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, lag(region) OVER w AS previous_region, lag(time) OVER w AS previous_time
  FROM t WHERE card_id IS NOT NULL AND time IS NOT NULL AND region IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY time, transaction_id)
)
SELECT transaction_id, card_id, region, previous_transaction_id, previous_region FROM p
WHERE region <> previous_region AND time - previous_time <= INTERVAL 60 MINUTE
"""
