"""Reference SQL (DuckDB dialect) for jobs on accounts, markets and stored trades.

Like :mod:`ledgerline.plans.reference_sql`, each constant is one query over the raw landing tables under their own
names and restates what a job returns.
"""

from __future__ import annotations

from ledgerline.plans import reference_sql as R

_TRADES = f"trades AS MATERIALIZED ({R.LATEST_TRADES_SQL})"
_TRANSFERS = f"transfers AS MATERIALIZED ({R.LATEST_TRANSFERS_SQL})"
_SUCCESS = r"lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'success'"
_MONTH = "strftime(event_ts_utc, '%Y-%m')"

TRANSFERS_USD_SQL = f"""WITH {_TRADES}, {_TRANSFERS},
  prices AS (SELECT token_id, event_ts_utc, arg_max(price_usd, trade_id) AS price FROM trades
    WHERE status = 'FILLED' AND price_usd > 0 AND isfinite(price_usd) AND event_ts_utc IS NOT NULL GROUP BY ALL)
SELECT t.transfer_id, t.sender_id, t.receiver_id, t.token_id, t.status, t.event_ts_utc, t.amount,
  p.price AS price_usd, p.event_ts_utc AS price_ts_utc, t.amount * p.price AS amount_usd
FROM transfers t ASOF LEFT JOIN prices p ON t.token_id = p.token_id AND t.event_ts_utc >= p.event_ts_utc"""

REVERSED_TRADES_SQL = f"""WITH {_TRADES},
  filled AS (SELECT * FROM trades WHERE status = 'FILLED' AND side IN ('BUY', 'SELL') AND event_ts_utc IS NOT NULL
    AND user_id IS NOT NULL AND token_id IS NOT NULL),
  marked AS (SELECT *, EXISTS (SELECT 1 FROM filled o WHERE o.user_id = f.user_id AND o.token_id = f.token_id
    AND o.side <> f.side AND abs(epoch_us(o.event_ts_utc) - epoch_us(f.event_ts_utc)) <= 300000000) AS near FROM filled f)
SELECT user_id, token_id, count(*) AS filled_trades, count(*) FILTER (near) AS reversed_trades,
  sum(trade_value_usd) FILTER (near) AS reversed_volume_usd
FROM marked GROUP BY ALL HAVING count(*) FILTER (near) > 0"""

ACCOUNT_POSITIONS_SQL = f"""WITH {_TRADES}, {_TRANSFERS},
  sent AS (SELECT * FROM transfers WHERE {_SUCCESS} AND sender_id IS DISTINCT FROM receiver_id AND amount > 0 AND isfinite(amount)),
  moves AS (SELECT user_id, token_id, CASE side WHEN 'BUY' THEN quantity ELSE 0 END AS b, CASE side WHEN 'SELL' THEN quantity ELSE 0 END AS s,
      0 AS r, 0 AS o FROM trades WHERE status = 'FILLED' AND side IN ('BUY', 'SELL') AND quantity > 0 AND isfinite(quantity)
    UNION ALL SELECT receiver_id, token_id, 0, 0, amount, 0 FROM sent UNION ALL SELECT sender_id, token_id, 0, 0, 0, amount FROM sent)
SELECT user_id, token_id, sum(b) AS bought, sum(s) AS sold, sum(r) AS received, sum(o) AS sent, sum(b) - sum(s) + sum(r) - sum(o) AS net_quantity
FROM moves WHERE user_id IS NOT NULL AND token_id IS NOT NULL GROUP BY user_id, token_id"""

ACCOUNT_CONCENTRATION_SQL = f"""WITH volumes AS (SELECT {_MONTH} AS month_id, user_id, sum(trade_value_usd) AS v FROM ({R.FACT_TRADES_SQL})
    WHERE trade_value_usd IS NOT NULL AND event_ts_utc IS NOT NULL GROUP BY ALL),
  totals AS (SELECT month_id, sum(v) AS total FROM volumes GROUP BY ALL HAVING sum(v) <> 0),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY month_id ORDER BY v DESC, user_id) AS n FROM volumes WHERE user_id IS NOT NULL)
SELECT t.month_id, count(r.user_id) AS accounts, t.total AS total_volume_usd, max(r.user_id) FILTER (n = 1) AS top_user_id,
  max(v) FILTER (n = 1) / t.total AS top_share, sum(v) FILTER (n <= 10) / t.total AS top10_share, sum((v / t.total) ** 2) AS hhi
FROM totals t LEFT JOIN ranked r USING (month_id) GROUP BY t.month_id, t.total"""

PRICE_BARS_SQL = f"""WITH {_TRADES}
SELECT token_id, date_trunc('hour', event_ts_utc) AS hour_start_utc, first(price_usd ORDER BY event_ts_utc, trade_id) AS open_usd,
  max(price_usd) AS high_usd, min(price_usd) AS low_usd, last(price_usd ORDER BY event_ts_utc, trade_id) AS close_usd,
  sum(trade_value_usd) / sum(quantity) AS vwap_usd, sum(quantity) AS quantity, sum(trade_value_usd) AS volume_usd, count(*) AS trades
FROM trades WHERE status = 'FILLED' AND price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity)
  AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL GROUP BY token_id, hour_start_utc"""

USER_GROWTH_SQL = f"""WITH active AS (SELECT DISTINCT user_id, date_trunc('month', event_ts_utc)::DATE AS m FROM
    (SELECT user_id, event_ts_utc FROM ({R.FACT_TRADES_SQL}) UNION ALL SELECT sender_id, event_ts_utc FROM ({R.FACT_P2P_SQL}))
    WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL),
  months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM active),
  firsts AS (SELECT user_id, min(m) AS first FROM active GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS month_id, a AS active_users, n AS new_users, r AS retained_users, a - n - r AS returning_users, b - r AS lost_users
FROM (SELECT m,
  (SELECT count(*) FROM active x WHERE x.m = months.m) AS a,
  (SELECT count(*) FROM firsts f WHERE f.first = months.m) AS n,
  (SELECT count(*) FROM active x WHERE x.m = months.m - INTERVAL 1 MONTH) AS b,
  (SELECT count(*) FROM active x JOIN active y USING (user_id) WHERE x.m = months.m AND y.m = months.m - INTERVAL 1 MONTH) AS r
  FROM months)"""

_EVENTS = f"(SELECT user_id, event_ts_utc FROM ({R.FACT_TRADES_SQL}) UNION ALL SELECT sender_id, event_ts_utc FROM ({R.FACT_P2P_SQL}))"

ACTIVE_USERS_ROLLING_SQL = f"""WITH active AS MATERIALIZED (SELECT DISTINCT user_id, event_ts_utc::DATE AS d FROM {_EVENTS}
    WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL),
  dates AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM active)
SELECT x.d AS activity_date, count(DISTINCT user_id) FILTER (a.d = x.d) AS dau, count(DISTINCT user_id) FILTER (a.d > x.d - 7) AS wau,
  count(DISTINCT user_id) AS mau, count(DISTINCT user_id) FILTER (a.d = x.d) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM dates x LEFT JOIN active a ON a.d <= x.d AND a.d > x.d - 30 GROUP BY x.d"""

SIGNUP_ACTIVATION_SQL = f"""WITH dated AS (SELECT user_id, region, CASE WHEN regexp_full_match(signup_date, '\\d{{4}}-\\d\\d-\\d\\d') THEN try_strptime(signup_date, '%Y-%m-%d')
      WHEN regexp_full_match(signup_date, '\\d\\d/\\d\\d/\\d{{4}}') THEN try_strptime(signup_date, '%d/%m/%Y') END::DATE AS d FROM raw_users WHERE user_id IS NOT NULL),
  signups AS (SELECT user_id, min(d) AS d FROM dated GROUP BY ALL),
  firsts AS (SELECT user_id, min(event_ts_utc)::DATE AS f FROM {_EVENTS} GROUP BY ALL),
  told AS (SELECT r.region, s.d, f.f - s.d AS days FROM (SELECT DISTINCT user_id, region FROM dated) r JOIN signups s USING (user_id) LEFT JOIN firsts f USING (user_id))
SELECT strftime(d, '%Y-%m') AS signup_month, region, count(*) AS users, count(*) FILTER (days < 0) AS active_before_signup,
  count(*) FILTER (days BETWEEN 0 AND 7) AS active_7d, count(*) FILTER (days BETWEEN 0 AND 30) AS active_30d, avg(days) FILTER (days >= 0) AS avg_days_to_activity
FROM told GROUP BY signup_month, region"""

TRANSFER_QUALITY_SQL = f"""WITH transfers AS MATERIALIZED ({R.FACT_P2P_SQL})
SELECT d AS snapshot_date, 'duplicate_transfers' AS check_name, sum(n - 1)::BIGINT AS cnt
FROM (SELECT min(event_ts_utc)::DATE AS d, count(*) AS n FROM transfers GROUP BY transfer_id) WHERE n > 1 GROUP BY d
UNION ALL SELECT event_ts_utc::DATE, 'failed_transfers', count(*) FROM transfers WHERE ({_SUCCESS}) IS NOT TRUE GROUP BY ALL"""

_NEXT = f"next AS MATERIALIZED ({R.LATEST_TRADES_SQL.replace('raw_trades', 'raw_trades_next')})"

STATUS_SNAPSHOTS_SQL = f"""WITH {_TRADES}, {_NEXT},
  changed AS (SELECT n.*, t.trade_id IS NOT NULL AS known FROM next n LEFT JOIN trades t USING (trade_id)
    WHERE t.trade_id IS NULL OR t.status IS DISTINCT FROM n.status)
SELECT trade_id, status, trade_updated_ts_utc, 1 AS valid_from_load, CASE WHEN trade_id IN (SELECT trade_id FROM changed) THEN 2 END AS valid_to_load,
  trade_id NOT IN (SELECT trade_id FROM changed) AS is_current FROM trades
UNION ALL SELECT trade_id, status, trade_updated_ts_utc, 2, NULL, true FROM changed"""

MERGE_BY_MONTH_SQL = f"""WITH {_TRADES}, {_NEXT},
  pairs AS (SELECT t.trade_id IS NOT NULL AS was, n.trade_id IS NOT NULL AS comes, strftime(t.event_ts_utc, '%Y-%m') AS old,
    CASE WHEN n.trade_id IS NULL THEN old ELSE strftime(n.event_ts_utc, '%Y-%m') END AS new FROM trades t FULL JOIN next n USING (trade_id)),
  ends AS (SELECT old AS month_id, 1 AS b, 0 AS a, 0 AS i, 0 AS r, 0 AS mi, (old IS DISTINCT FROM new)::INT AS mo FROM pairs WHERE was
    UNION ALL SELECT new, 0, 1, (NOT was)::INT, (was AND comes AND old IS NOT DISTINCT FROM new)::INT,
      (was AND old IS DISTINCT FROM new)::INT, 0 FROM pairs)
SELECT month_id, sum(b) AS rows_before, sum(a) AS rows_after, sum(i) AS inserted, sum(r) AS replaced, sum(mi) AS moved_in, sum(mo) AS moved_out,
  sum(i + r + mi + mo) > 0 AS rewritten FROM ends GROUP BY month_id"""

_CODE = r"upper(regexp_replace(user_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"
UNREGISTERED_ACCOUNTS_SQL = f"""WITH {_TRADES}, {_TRANSFERS},
  seen AS (SELECT user_id, 1 AS t, 0 AS s, 0 AS r, trade_value_usd AS v FROM trades
    UNION ALL SELECT sender_id, 0, 1, 0, NULL FROM transfers UNION ALL SELECT receiver_id, 0, 0, 1, NULL FROM transfers),
  spelt AS (SELECT {_CODE} AS code, min(user_id) AS id FROM raw_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(user_id) = max(user_id))
SELECT user_id, sum(t) AS trades, sum(s) AS sent, sum(r) AS received, sum(v) AS volume_usd, any_value(id) AS registered_as
FROM seen LEFT JOIN spelt ON code = {_CODE} WHERE user_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL) GROUP BY user_id"""

SCREENING_SQL = f"""WITH t AS MATERIALIZED ({R.FACT_TRADES_SQL}), p AS MATERIALIZED ({R.FACT_P2P_SQL}),
  value AS (SELECT quantile_disc(trade_value_usd, 0.999) AS bar FROM t WHERE event_ts_utc >= TIMESTAMP '2025-06-01'),
  amounts AS (SELECT token_id, quantile_disc(amount, 0.999) AS bar FROM p WHERE event_ts_utc >= TIMESTAMP '2025-06-01' GROUP BY token_id),
  found AS (SELECT user_id, 'reversed_trades' AS check_name, reversed_trades AS n FROM ({REVERSED_TRADES_SQL})
    UNION ALL SELECT user_id, 'negative_positions', 1 FROM ({ACCOUNT_POSITIONS_SQL}) WHERE net_quantity < -1e-9 * greatest(bought, sold, received, sent)
    UNION ALL SELECT user_id, 'high_value_trades', 1 FROM t, value WHERE trade_value_usd > bar
    UNION ALL SELECT sender_id, 'high_p2p_transfers', 1 FROM p JOIN amounts USING (token_id) WHERE amount > bar
    UNION ALL SELECT user_id, 'unregistered_account', trades + sent + received FROM ({UNREGISTERED_ACCOUNTS_SQL}) WHERE registered_as IS NULL)
SELECT user_id, check_name, sum(n) AS cnt FROM found WHERE user_id IS NOT NULL GROUP BY ALL"""

_POSITIONS = f"({ACCOUNT_POSITIONS_SQL})"
TOKEN_HOLDERS_SQL = f"""WITH {_TRADES}, {_TRANSFERS},
  good AS (SELECT * FROM transfers WHERE {_SUCCESS} AND sender_id IS DISTINCT FROM receiver_id AND amount > 0 AND isfinite(amount)),
  moves AS (SELECT user_id, token_id, event_ts_utc, if(side = 'BUY', quantity, 0) AS b, if(side = 'SELL', quantity, 0) AS s, 0 AS r, 0 AS o
      FROM trades WHERE status = 'FILLED' AND side IN ('BUY', 'SELL') AND quantity > 0 AND isfinite(quantity)
    UNION ALL SELECT receiver_id, token_id, event_ts_utc, 0, 0, amount, 0 FROM good
    UNION ALL SELECT sender_id, token_id, event_ts_utc, 0, 0, 0, amount FROM good),
  usable AS (SELECT *, date_trunc('month', event_ts_utc)::DATE AS m FROM moves WHERE user_id IS NOT NULL AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL),
  months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM usable),
  held AS (SELECT month, token_id, user_id, sum(b) - sum(s) + sum(r) - sum(o) AS q FROM months JOIN usable ON m <= month GROUP BY ALL
    HAVING sum(b) - sum(s) + sum(r) - sum(o) > 1e-9 * greatest(sum(b), sum(s), sum(r), sum(o))),
  ranked AS (SELECT *, row_number() OVER w AS n, sum(q) OVER (PARTITION BY month, token_id) AS total FROM held
    WINDOW w AS (PARTITION BY month, token_id ORDER BY q DESC, user_id))
SELECT strftime(month, '%Y-%m') AS month_id, token_id, count(*) AS holders, sum(q) AS held_quantity, max(user_id) FILTER (n = 1) AS top_user_id,
  max(q / total) AS top_share, sum(q / total) FILTER (n <= 10) AS top10_share, sum((q / total) ** 2) AS hhi FROM ranked GROUP BY month, token_id"""

VALUE_AT_RISK_SQL = f"""WITH {_TRADES},
  prices AS (SELECT token_id, event_ts_utc::DATE AS d, arg_max(price_usd, (event_ts_utc, trade_id)) AS price FROM trades
    WHERE status = 'FILLED' AND price_usd > 0 AND isfinite(price_usd) AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL GROUP BY ALL),
  dates AS (SELECT unnest(generate_series(DATE '2025-06-30' - 250, DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day),
  wanted AS (SELECT day, token_id FROM dates, (SELECT DISTINCT token_id FROM prices)),
  daily AS (SELECT w.token_id, day, price, lag(price) OVER (PARTITION BY w.token_id ORDER BY day) AS before
    FROM wanted w ASOF LEFT JOIN prices p ON w.token_id = p.token_id AND w.day >= p.d),
  held AS (SELECT user_id, token_id, net_quantity * price AS v FROM {_POSITIONS} JOIN daily USING (token_id)
    WHERE day = DATE '2025-06-30' AND price IS NOT NULL AND net_quantity > 1e-9 * greatest(bought, sold, received, sent)),
  losses AS (SELECT user_id, day, sum(v * coalesce(1 - price / before, 0)) AS loss FROM held JOIN daily USING (token_id)
    WHERE day > DATE '2025-06-30' - 250 GROUP BY ALL),
  third AS (SELECT user_id, greatest(list_sort(list(loss), 'DESC')[3], 0) AS var_99_usd FROM losses GROUP BY ALL)
SELECT user_id, sum(v) AS value_usd, max(v) / sum(v) AS largest_token_share, any_value(var_99_usd) AS var_99_usd FROM held JOIN third USING (user_id) GROUP BY user_id"""
