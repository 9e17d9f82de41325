-- First broken rule of each distinct rate message.
WITH m AS (SELECT DISTINCT ON (feed_id) * FROM rate_feed),
k AS (SELECT DISTINCT e.code, t.symbol FROM markets x
      JOIN exchanges e ON e.exchange_id = x.exchange_id JOIN tokens t ON t.token_id = x.token_id),
r AS (
  SELECT feed_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.code = m.exchange_code AND k.symbol = m.token_symbol) THEN 'unresolved'
    WHEN rate_value IS NULL THEN 'null_rate'
    WHEN is_current IS NULL THEN 'null_flag'
    WHEN NOT (round(rate_value, 6) BETWEEN -1 AND 1) THEN 'rate_range'
    WHEN effective_to IS NOT NULL AND NOT (effective_to > effective_from) THEN 'period' END AS rule
  FROM m)
SELECT feed_id, rule FROM r WHERE rule IS NOT NULL
