"""Reference SQL (DuckDB) for the streaming queries, stated over the whole
feed as a table."""

from .authorization_sql import CARD_PROFILE_SQL, PRECHECK_REASON_SQL, zip_of
from .feed_sql import CLASSIFIED_FEED_SQL, FEED_DECODE_SQL, FEED_REASON_SQL
from .reports_sql import EVENT_TIME_SQL

STREAM_ENRICHED_SQL = f"""
SELECT d.*, p.card_id IS NOT NULL AS card_found,
       CASE WHEN p.card_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.credit_limit END AS credit_limit,
       CASE WHEN p.card_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.current_balance END AS current_balance,
       p.customer_zip, {zip_of('d.location')} AS merchant_zip
FROM ({FEED_DECODE_SQL}) d LEFT JOIN ({CARD_PROFILE_SQL}) p ON p.card_id = d.card_id
"""

STREAM_ENRICH_SQL = f"""
SELECT topic_offset, card_id, amount, card_found, credit_limit, current_balance, customer_zip, merchant_zip
FROM ({STREAM_ENRICHED_SQL}) e
"""

# The stream ledger: per card in topic-offset order, without messages on cards
# that have no limit or balance.
AUTHORIZATION_STREAM_SQL = f"""
WITH RECURSIVE ok AS (
  SELECT *, {PRECHECK_REASON_SQL} AS precheck_reason,
         row_number() OVER (PARTITION BY card_id ORDER BY topic_offset) AS rn
  FROM ({STREAM_ENRICHED_SQL}) e
  WHERE credit_limit IS NOT NULL AND current_balance IS NOT NULL
),
fold(card_id, rn, bal, over_limit) AS (
  SELECT card_id, 0::BIGINT, any_value(current_balance)::DECIMAL(18,2), false FROM ok GROUP BY card_id
  UNION ALL
  SELECT o.card_id, o.rn,
         CASE WHEN o.precheck_reason IS NULL AND f.bal + o.amount <= o.credit_limit
              THEN (f.bal + o.amount)::DECIMAL(18,2) ELSE f.bal END,
         o.precheck_reason IS NULL AND f.bal + o.amount > o.credit_limit
  FROM fold f JOIN ok o ON o.card_id = f.card_id AND o.rn = f.rn + 1
)
SELECT o.topic_offset, o.transaction_id, o.card_id, o.merchant_name, o."timestamp", o.amount, o.location,
       o.transaction_type, o.related_transaction_id,
       CASE WHEN o.precheck_reason IS NULL AND NOT f.over_limit THEN 'pending' ELSE 'declined' END AS status,
       coalesce(o.precheck_reason, CASE WHEN f.over_limit THEN 'over_limit' END) AS decline_reason,
       f.bal AS pending_balance
FROM ok o JOIN fold f ON f.card_id = o.card_id AND f.rn = o.rn
"""

STREAM_BALANCE_SYNC_SQL = f"""
WITH l AS ({AUTHORIZATION_STREAM_SQL}),
last AS (
  SELECT card_id, arg_max(pending_balance, topic_offset) AS bal FROM l WHERE status = 'pending' GROUP BY card_id
)
SELECT c.card_id, CASE WHEN last.card_id IS NOT NULL THEN last.bal ELSE c.current_balance END AS current_balance
FROM cards c LEFT JOIN last ON last.card_id = c.card_id
"""

STREAM_HOURLY_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ({EVENT_TIME_SQL})::TIMESTAMP) AS window_start, count(*) AS messages,
       sum(amount)::DECIMAL(18,2) AS amount_total
FROM ({FEED_DECODE_SQL}) d WHERE ({EVENT_TIME_SQL}) IS NOT NULL GROUP BY 1
"""

STREAM_MERCHANT_TOTALS_SQL = f"""
SELECT merchant_name, count(*) AS messages, sum(amount)::DECIMAL(18,2) AS amount_total, max(topic_offset) AS last_offset
FROM ({FEED_DECODE_SQL}) d GROUP BY merchant_name
"""

STREAM_REJECTS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM (SELECT topic_offset, {FEED_REASON_SQL} AS reason FROM ({CLASSIFIED_FEED_SQL}) c) r
WHERE reason IS NOT NULL GROUP BY reason
"""

FEED_DEDUP_SQL = f"""
SELECT topic_offset, transaction_id, value FROM (
  SELECT topic_offset, transaction_id, value,
         row_number() OVER (PARTITION BY transaction_id ORDER BY topic_offset) AS rn
  FROM ({CLASSIFIED_FEED_SQL}) c
) x WHERE transaction_id IS NULL OR rn = 1
"""

CARD_VELOCITY_ALERTS_SQL = f"""
WITH ev AS (
  SELECT card_id, amount, ({EVENT_TIME_SQL})::TIMESTAMP AS ts FROM ({FEED_DECODE_SQL}) d
),
w AS (
  SELECT card_id, amount, time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start
  FROM ev, (SELECT unnest([0, 1, 2, 3]) AS k) ks
  WHERE ts IS NOT NULL
)
SELECT card_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       sum(amount)::DECIMAL(18,2) AS amount_total
FROM w GROUP BY card_id, window_start HAVING count(*) >= 5
"""

# Card ids without their prefix, and amounts without commas between thousands.
REPLAY_REJECTS_SQL = f"""
WITH mended AS (
  SELECT topic_offset, regexp_replace(trim(card_txt), '^card-', '') AS card_txt,
         CASE WHEN regexp_full_match(trim(amount_txt), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]{{1,2}})?')
              THEN replace(trim(amount_txt), ',', '') ELSE trim(amount_txt) END AS amount_txt
  FROM ({CLASSIFIED_FEED_SQL}) c WHERE is_object AND {FEED_REASON_SQL} IS NOT NULL
)
SELECT topic_offset, try_cast(trim(card_txt) AS BIGINT) AS card_id, try_cast(amount_txt AS DECIMAL(18,2)) AS amount
FROM mended
WHERE regexp_full_match(trim(card_txt), '[+-]?[0-9]+') AND try_cast(trim(card_txt) AS BIGINT) IS NOT NULL
  AND regexp_full_match(amount_txt, '[+-]?[0-9]+([.][0-9]{{1,2}})?') AND try_cast(amount_txt AS DECIMAL(18,2)) IS NOT NULL
"""
