"""Reference SQL (DuckDB) for settlement and rescoring."""

from .authorization_sql import LEDGER_SQL

def approved_of(ledger_src: str) -> str:
    return f"""
SELECT transaction_id, card_id, merchant_name, "timestamp", amount, location, transaction_type,
       related_transaction_id,
       CASE WHEN status = 'pending' THEN 'approved' ELSE status END AS status, pending_balance
FROM {ledger_src}
"""


def net_of(ledger_src: str) -> str:
    return f"""
SELECT card_id, coalesce(sum(amount), 0)::DECIMAL(18,2) AS net_amount, count(*) AS approved_rows
FROM ({approved_of(ledger_src)}) a WHERE status = 'approved' AND card_id IS NOT NULL GROUP BY card_id
"""


def cards_settled_of(ledger_src: str, posts: int = 1) -> str:
    """Cards after settlement; ``posts=2`` adds each net twice (the live
    balance already held the accepted amounts)."""
    return f"""
SELECT c.card_id, c.customer_id, c.card_type_id, c.card_number, c.expiration_date, c.credit_limit,
       CASE WHEN n.card_id IS NOT NULL THEN (coalesce(c.current_balance, 0) + {posts} * n.net_amount)::DECIMAL(18,2)
            ELSE c.current_balance END AS current_balance,
       c.issue_date
FROM cards c LEFT JOIN ({net_of(ledger_src)}) n ON n.card_id = c.card_id
"""


APPROVED_LEDGER_SQL = approved_of("ledger")

CARD_NET_AMOUNTS_SQL = net_of("ledger")

SETTLEMENT_BALANCES_SQL = f"""
SELECT n.card_id, n.net_amount, coalesce(c.current_balance, 0)::DECIMAL(18,2) AS live_balance,
       (coalesce(c.current_balance, 0) + n.net_amount)::DECIMAL(18,2) AS new_balance
FROM ({CARD_NET_AMOUNTS_SQL}) n LEFT JOIN cards c ON c.card_id = n.card_id
"""

CARDS_SETTLED_SQL = cards_settled_of("ledger")


def exposure_of(cards_sql: str) -> str:
    return f"""
SELECT customer_id, coalesce(sum(current_balance), 0)::DECIMAL(18,2) AS total_balance,
       coalesce(sum(credit_limit), 0)::DECIMAL(18,2) AS total_limit, count(*) AS card_count
FROM ({cards_sql}) x GROUP BY customer_id
"""


def score_change_of(b: str, l: str) -> str:
    return f"""CASE WHEN {l} <= 0 THEN 15 WHEN {b} < 0 THEN 0
     WHEN 100 * {b} <= 10 * {l} THEN 15 WHEN 100 * {b} <= 20 * {l} THEN 10
     WHEN 100 * {b} <= 30 * {l} THEN 5 WHEN 100 * {b} <= 50 * {l} THEN -5
     WHEN 100 * {b} <= 70 * {l} THEN -15 ELSE -25 END"""


def new_limit_of(lim: str, chg: str) -> str:
    return f"""CASE WHEN {chg} < 0 AND {lim} >= 0 THEN
       round_even({lim} * CASE WHEN {chg} <= -20 THEN 0.85 WHEN {chg} <= -10 THEN 0.90 ELSE 0.95 END, -2)
       ELSE {lim} END::DECIMAL(18,2)"""


CUSTOMER_EXPOSURE_SQL = exposure_of(CARDS_SETTLED_SQL)


def scores_of(cards_sql: str) -> str:
    return f"""
SELECT cu.customer_id, cu.credit_score AS old_score,
       CASE WHEN e.customer_id IS NOT NULL THEN {score_change_of('e.total_balance', 'e.total_limit')} END AS score_change,
       cu.credit_score + coalesce(CASE WHEN e.customer_id IS NOT NULL
            THEN {score_change_of('e.total_balance', 'e.total_limit')} END, 0) AS credit_score
FROM customers cu LEFT JOIN ({exposure_of(cards_sql)}) e ON e.customer_id = cu.customer_id
"""


CUSTOMER_SCORES_SQL = scores_of(CARDS_SETTLED_SQL)


def limits_of(cards_sql: str) -> str:
    return f"""
SELECT c.card_id, c.customer_id, c.credit_limit AS old_limit,
       {new_limit_of('c.credit_limit', 's.score_change')} AS credit_limit, c.current_balance
FROM ({cards_sql}) c LEFT JOIN ({scores_of(cards_sql)}) s ON s.customer_id = c.customer_id
"""


CARD_LIMITS_SQL = f"SELECT card_id, customer_id, old_limit, credit_limit FROM ({limits_of(CARDS_SETTLED_SQL)}) x"

SETTLEMENT_JOB_SQL = f"SELECT card_id, customer_id, current_balance, credit_limit FROM ({limits_of(CARDS_SETTLED_SQL)}) x"

CREDIT_USAGE_SQL = """
SELECT customer_id, coalesce(sum(current_balance), 0)::DECIMAL(18,2) AS total_balance,
       coalesce(sum(credit_limit), 0)::DECIMAL(18,2) AS total_limit,
       CASE WHEN coalesce(sum(credit_limit), 0) <= 0 THEN 0.0
            ELSE coalesce(sum(current_balance), 0)::DOUBLE / sum(credit_limit)::DOUBLE * 100 END AS usage_pct
FROM cards GROUP BY customer_id
"""

SCORE_ADJUSTMENT_SQL = f"""
SELECT customer_id, old_score AS credit_score, coalesce(score_change, 0) AS score_change,
       credit_score AS new_score
FROM ({scores_of('SELECT * FROM cards')}) s
"""

LIMIT_ADJUSTMENT_SQL = f"""
SELECT c.card_id, c.customer_id, c.credit_limit, s.score_change,
       {new_limit_of('c.credit_limit', 's.score_change')} AS new_limit
FROM cards c LEFT JOIN ({scores_of('SELECT * FROM cards')}) s ON s.customer_id = c.customer_id
"""

APPROVED_REPORT_SQL = f"""
SELECT cu.name, ca.card_number, l.transaction_id, l.amount, l.status
FROM ({APPROVED_LEDGER_SQL}) l JOIN cards ca ON ca.card_id = l.card_id
JOIN customers cu ON cu.customer_id = ca.customer_id
WHERE l.status = 'approved'
"""

APPROVED_SAMPLE_SQL = f"""
SELECT * FROM ({APPROVED_REPORT_SQL}) r ORDER BY transaction_id, amount, card_number LIMIT 5
"""

LATEST_PENDING_BALANCE_SQL = """
SELECT card_id, max(transaction_id) AS last_transaction_id,
       max(pending_balance) FILTER (WHERE rk = 1) AS balance
FROM (SELECT *, rank() OVER (PARTITION BY card_id ORDER BY transaction_id DESC) AS rk
      FROM ledger WHERE status IN ('pending', 'approved') AND card_id IS NOT NULL
        AND pending_balance IS NOT NULL) a
GROUP BY card_id
"""

SCORE_CHANGE_DISTRIBUTION_SQL = f"""
SELECT score_change, count(*) AS customers, avg(old_score) AS avg_old_score
FROM ({CUSTOMER_SCORES_SQL}) s WHERE score_change IS NOT NULL GROUP BY score_change
"""

LIMIT_CUT_SUMMARY_SQL = f"""
SELECT CASE WHEN s.score_change <= -20 THEN '0.85' WHEN s.score_change <= -10 THEN '0.90' ELSE '0.95' END AS factor,
       count(*) AS cards, sum(c.credit_limit)::DECIMAL(18,2) AS old_total,
       sum({new_limit_of('c.credit_limit', 's.score_change')})::DECIMAL(18,2) AS new_total
FROM ({CARDS_SETTLED_SQL}) c JOIN ({CUSTOMER_SCORES_SQL}) s ON s.customer_id = c.customer_id
WHERE s.score_change < 0 AND c.credit_limit >= 0
GROUP BY 1
"""

# Full cycle: the batch ledger of the transaction file, settled once.

FULL_CYCLE_SQL = f"SELECT card_id, customer_id, current_balance, credit_limit FROM ({limits_of(cards_settled_of(f'({LEDGER_SQL}) lg'))}) x"
FULL_CYCLE_DOUBLE_POST_SQL = f"SELECT card_id, customer_id, current_balance, credit_limit FROM ({limits_of(cards_settled_of(f'({LEDGER_SQL}) lg', posts=2))}) x"


def _stress_round(cards_sql: str, scores_sql: str) -> tuple[str, str]:
    exposure = exposure_of(cards_sql)
    change = score_change_of("e.total_balance", "e.total_limit")
    new_scores = f"""
SELECT s.customer_id, s.score + coalesce({change}, 0) AS score
FROM ({scores_sql}) s LEFT JOIN ({exposure}) e ON e.customer_id = s.customer_id
"""
    new_cards = f"""
SELECT c.card_id, c.customer_id, c.current_balance,
       {new_limit_of('c.credit_limit', 'CASE WHEN s.customer_id IS NOT NULL THEN ' + change + ' END')} AS credit_limit
FROM ({cards_sql}) c LEFT JOIN ({exposure}) e ON e.customer_id = c.customer_id
LEFT JOIN customers s ON s.customer_id = c.customer_id
"""
    return new_cards, new_scores


def _stress_projection(rounds: int = 3) -> str:
    cards_sql = "SELECT card_id, customer_id, current_balance, credit_limit FROM cards"
    scores_sql = "SELECT customer_id, credit_score AS score FROM customers"
    for _ in range(rounds):
        cards_sql, scores_sql = _stress_round(cards_sql, scores_sql)
    return f"""
SELECT c.card_id, c.customer_id, c.credit_limit AS limit_round3, s.score AS owner_score_round3
FROM ({cards_sql}) c LEFT JOIN ({scores_sql}) s ON s.customer_id = c.customer_id
"""


LIMIT_STRESS_PROJECTION_SQL = _stress_projection()

SETTLEMENT_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT card_id FROM settled_cards UNION SELECT card_id FROM live_cards
  UNION SELECT card_id FROM ledger WHERE card_id IS NOT NULL
),
net AS (SELECT card_id, sum(amount) AS net FROM ledger WHERE status = 'pending' GROUP BY card_id),
j AS (
  SELECT ids.card_id, s.current_balance AS settled_balance, l.current_balance AS live_balance,
         coalesce(net.net, 0)::DECIMAL(18,2) AS unsettled_net
  FROM ids LEFT JOIN settled_cards s USING (card_id) LEFT JOIN live_cards l USING (card_id) LEFT JOIN net USING (card_id)
)
SELECT *, (coalesce(live_balance, 0) - coalesce(settled_balance, 0) - unsettled_net)::DECIMAL(18,2) AS unexplained
FROM j WHERE coalesce(live_balance, 0) - coalesce(settled_balance, 0) - unsettled_net <> 0
"""
