-- First broken rule of each distinct price message.
WITH m AS (SELECT DISTINCT ON (feed_id) * FROM price_feed),
k AS (SELECT DISTINCT e.code, t.symbol FROM markets x
      JOIN exchanges e ON e.exchange_id = x.exchange_id JOIN tokens t ON t.token_id = x.token_id),
r AS (
  SELECT feed_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.code = m.exchange_code AND k.symbol = m.token_symbol) THEN 'unresolved'
    WHEN price IS NULL THEN 'null_price'
    WHEN delay_ms IS NULL THEN 'null_delay'
    WHEN NOT (round(price, 8) > 0) THEN 'price_not_positive'
    WHEN round(price, 8) >= 1000000000000 THEN 'price_overflow' END AS rule
  FROM m)
SELECT feed_id, rule FROM r WHERE rule IS NOT NULL
