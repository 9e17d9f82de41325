-- The newest positive tick at or before 2026-05-20 12:00 UTC, per listed market.
WITH lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY last_update DESC, price_id DESC) AS rn
    FROM market_prices WHERE price > 0 AND last_update <= TIMESTAMPTZ '2026-05-20 12:00:00+00') WHERE rn = 1)
SELECT m.market_id, e.code AS exchange, t.symbol AS token, lp.price, lp.last_update, lp.price_id
FROM lp
JOIN markets m ON m.market_id = lp.market_id
JOIN exchanges e ON e.exchange_id = m.exchange_id
JOIN tokens t ON t.token_id = m.token_id
