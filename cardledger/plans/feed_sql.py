"""Reference SQL (DuckDB) for the topic feed."""

from .reports_sql import EVENT_TIME_SQL

# Parsed message fields: value must be a JSON object; fields read as text.
# Invalid JSON is swapped for an empty object before extraction, since the
# extraction functions raise on malformed input.
FEED_FIELDS_SQL = """
SELECT topic_offset, publish_time, value, is_object,
       json_extract_string(v, '$.transaction_id') AS tid_txt,
       json_extract_string(v, '$.card_id') AS card_txt,
       json_extract_string(v, '$.amount') AS amount_txt,
       json_extract_string(v, '$.merchant_name') AS merchant_name,
       json_extract_string(v, '$.timestamp') AS "timestamp",
       json_extract_string(v, '$.location') AS location,
       json_extract_string(v, '$.transaction_type') AS transaction_type,
       json_extract_string(v, '$.related_transaction_id') AS rel_txt
FROM (
  SELECT *, CASE WHEN is_object THEN value ELSE '{}' END AS v
  FROM (
    SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value ELSE 'null' END) = 'OBJECT', false) AS is_object
    FROM transaction_feed
  ) a
) b
"""

CLASSIFIED_FEED_SQL = f"""
SELECT *,
       CASE WHEN regexp_full_match(trim(card_txt), '[+-]?[0-9]+') THEN try_cast(trim(card_txt) AS BIGINT) END AS card_id,
       CASE WHEN regexp_full_match(trim(amount_txt), '[+-]?[0-9]+([.][0-9]{{1,2}})?') THEN try_cast(trim(amount_txt) AS DECIMAL(18,2)) END AS amount,
       CASE WHEN regexp_full_match(trim(tid_txt), '[+-]?[0-9]+') THEN try_cast(trim(tid_txt) AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(trim(rel_txt), '[+-]?[0-9]+') THEN try_cast(trim(rel_txt) AS BIGINT) END AS related_transaction_id
FROM ({FEED_FIELDS_SQL}) f
"""

FEED_REASON_SQL = """
CASE WHEN NOT is_object THEN 'bad_json'
     WHEN card_txt IS NULL OR card_txt = '' THEN 'missing_card_id'
     WHEN card_id IS NULL THEN 'bad_card_id'
     WHEN amount_txt IS NULL OR amount_txt = '' THEN 'missing_amount'
     WHEN amount IS NULL THEN 'bad_amount' END
"""

FEED_DECODE_SQL = f"""
SELECT topic_offset, publish_time, transaction_id, card_id, merchant_name, "timestamp", amount, location,
       transaction_type, related_transaction_id
FROM ({CLASSIFIED_FEED_SQL}) c WHERE {FEED_REASON_SQL} IS NULL
"""

FEED_REJECTS_SQL = f"""
SELECT topic_offset, value, {FEED_REASON_SQL} AS reason
FROM ({CLASSIFIED_FEED_SQL}) c WHERE {FEED_REASON_SQL} IS NOT NULL
"""

FEED_LATENESS_PROFILE_SQL = f"""
WITH l AS (
  SELECT epoch_us(publish_time) - epoch_us(({EVENT_TIME_SQL})::TIMESTAMPTZ) AS lag
  FROM ({FEED_FIELDS_SQL}) f WHERE is_object
)
SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag <= 120000000 THEN 'on_time'
            WHEN lag <= 3600000000 THEN 'late_1h' WHEN lag <= 86400000000 THEN 'late_24h' ELSE 'late_more' END AS bucket,
       count(*) AS messages, floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM l GROUP BY 1
"""
