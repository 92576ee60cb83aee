"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Tables are views under their own names.  These statements are an
independent second implementation used to test the Spark plans; they are
written for clarity, not speed (the running balance is a recursive CTE).
"""

# The first standalone five-digit run of a text: group 2 of this pattern
# (RE2 has no look-around, so the boundary characters are matched).
ZIP_REGEX_SQL = r"'(^|[^\pL\pN_])(\p{Nd}{5})([^\pL\pN_]|$)'"


def zip_of(expr: str) -> str:
    return f"nullif(regexp_extract({expr}, {ZIP_REGEX_SQL}, 2), '')"


# Card profile: limit, balance, owner found and owner's home ZIP.
CARD_PROFILE_SQL = f"""
SELECT ca.card_id, ca.customer_id, ca.credit_limit, ca.current_balance,
       cu.customer_id IS NOT NULL AS customer_found,
       {zip_of('cu.address')} AS customer_zip
FROM cards ca LEFT JOIN customers cu ON cu.customer_id = ca.customer_id
"""

# Transactions with their card's limit (0 for unknown cards), balance,
# both ZIPs and the reason a row cannot be judged.
ENRICHED_TRANSACTIONS_SQL = f"""
SELECT t.*,
       p.card_id IS NOT NULL AS card_found,
       CASE WHEN p.card_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.credit_limit END AS credit_limit,
       CASE WHEN p.card_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.current_balance END AS current_balance,
       p.customer_zip,
       {zip_of('t.location')} AS merchant_zip,
       CASE WHEN t.card_id IS NULL THEN 'missing_card_id'
            WHEN t.amount IS NULL THEN 'missing_amount'
            WHEN p.card_id IS NOT NULL AND p.credit_limit IS NULL THEN 'card_without_limit'
            WHEN p.card_id IS NOT NULL AND p.current_balance IS NULL THEN 'card_without_balance'
       END AS reject_reason
FROM transactions t LEFT JOIN ({CARD_PROFILE_SQL}) p ON p.card_id = t.card_id
"""

PRECHECK_REASON_SQL = """
CASE WHEN amount < 0 AND coalesce(transaction_type IN ('refund', 'cancellation'), false) = false
          THEN 'negative_amount'
     WHEN abs(amount) * 2 >= credit_limit THEN 'large_amount'
     WHEN customer_zip IS NOT NULL AND merchant_zip IS NOT NULL
          AND substr(customer_zip, 1, 1) <> substr(merchant_zip, 1, 1) THEN 'far_location'
END
"""

# The ledger: rules 1-3 per row, then the running balance of rule 4 per
# card in transaction-id order, as a recursive CTE over row numbers.
LEDGER_SQL = f"""
WITH RECURSIVE ok AS (
  SELECT *, {PRECHECK_REASON_SQL} AS precheck_reason,
         row_number() OVER (PARTITION BY card_id ORDER BY transaction_id) AS rn
  FROM ({ENRICHED_TRANSACTIONS_SQL}) e
  WHERE reject_reason IS NULL
),
fold(card_id, rn, bal, over_limit) AS (
  SELECT card_id, 0::BIGINT, any_value(current_balance)::DECIMAL(18,2), false
  FROM ok GROUP BY card_id
  UNION ALL
  SELECT o.card_id, o.rn,
         CASE WHEN o.precheck_reason IS NULL AND f.bal + o.amount <= o.credit_limit
              THEN (f.bal + o.amount)::DECIMAL(18,2) ELSE f.bal END,
         o.precheck_reason IS NULL AND f.bal + o.amount > o.credit_limit
  FROM fold f JOIN ok o ON o.card_id = f.card_id AND o.rn = f.rn + 1
)
SELECT o.*,
       CASE WHEN o.precheck_reason IS NULL AND NOT f.over_limit THEN 'pending' ELSE 'declined' END AS status,
       coalesce(o.precheck_reason, CASE WHEN f.over_limit THEN 'over_limit' END) AS decline_reason,
       f.bal AS pending_balance
FROM ok o JOIN fold f ON f.card_id = o.card_id AND f.rn = o.rn
"""

AUTHORIZE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, card_id, merchant_name, "timestamp", amount, location, transaction_type,
       related_transaction_id, status, decline_reason, pending_balance
FROM ({LEDGER_SQL}) l
"""

# Money with the second decimal only where it isn't zero.
PRINTED_MONEY_SQL = "regexp_replace(({})::DECIMAL(20,2)::VARCHAR, '0$', '')"

DECLINE_MESSAGES_SQL = f"""
SELECT transaction_id, card_id, 'Transaction ' || transaction_id || ' declined: ' || CASE decline_reason
         WHEN 'negative_amount' THEN 'Negative amount for non-refunded/cancelled transaction'
         WHEN 'large_amount' THEN 'Amount ' || {PRINTED_MONEY_SQL.format('abs(amount)')} ||
              ' is >= 50% of credit limit ' || {PRINTED_MONEY_SQL.format('credit_limit')}
         WHEN 'far_location' THEN 'Merchant location ' || merchant_zip || ' too far from customer ' || customer_zip
         ELSE 'Pending balance ' || {PRINTED_MONEY_SQL.format('pending_balance + amount')} ||
              ' exceeds credit limit ' || {PRINTED_MONEY_SQL.format('credit_limit')} END AS message
FROM ({LEDGER_SQL}) l WHERE status = 'declined'
"""

DECLINE_SUMMARY_SQL = f"""
SELECT CASE WHEN status = 'pending' THEN 'pending' ELSE decline_reason END AS outcome,
       count(*) AS rows, sum(amount)::DECIMAL(18,2) AS amount_total, count(DISTINCT card_id) AS cards
FROM ({LEDGER_SQL}) l GROUP BY 1
"""

CUSTOMER_ZIP_CODES_SQL = f"SELECT customer_id, {zip_of('address')} AS zip FROM customers"

MERCHANT_ZIP_CODES_SQL = f"SELECT transaction_id, location, {zip_of('location')} AS merchant_zip FROM transactions"

ZIP_PROXIMITY_SQL = f"""
SELECT transaction_id, card_id, customer_zip, merchant_zip,
       coalesce(length(customer_zip) >= 5 AND length(merchant_zip) >= 5
                AND substr(customer_zip, 1, 1) = substr(merchant_zip, 1, 1), false) AS close
FROM ({ENRICHED_TRANSACTIONS_SQL}) e
"""

RULE_NEGATIVE_AMOUNT_SQL = """
SELECT transaction_id, amount, transaction_type,
       coalesce(amount < 0 AND NOT coalesce(transaction_type IN ('refund', 'cancellation'), false), false) AS fails
FROM transactions
"""

RULE_LARGE_AMOUNT_SQL = f"""
SELECT transaction_id, card_id, amount, credit_limit,
       coalesce(abs(amount) * 2 >= credit_limit, false) AS fails
FROM ({ENRICHED_TRANSACTIONS_SQL}) e
"""

RULE_FAR_LOCATION_SQL = f"""
SELECT transaction_id, customer_zip, merchant_zip,
       coalesce(customer_zip IS NOT NULL AND merchant_zip IS NOT NULL
                AND substr(customer_zip, 1, 1) <> substr(merchant_zip, 1, 1), false) AS fails
FROM ({ENRICHED_TRANSACTIONS_SQL}) e
"""

PRECHECK_VERDICTS_SQL = f"""
SELECT transaction_id, card_id, {PRECHECK_REASON_SQL} AS precheck_reason
FROM ({ENRICHED_TRANSACTIONS_SQL}) e
WHERE card_id IS NOT NULL AND amount IS NOT NULL
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT transaction_id, card_id, reject_reason AS reason
FROM ({ENRICHED_TRANSACTIONS_SQL}) e WHERE reject_reason IS NOT NULL
"""
