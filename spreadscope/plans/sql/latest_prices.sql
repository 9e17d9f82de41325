-- The newest positive tick of each listed market.
WITH lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY last_update DESC, price_id DESC) AS rn
    FROM market_prices WHERE price > 0) WHERE rn = 1)
SELECT m.market_id, e.code AS exchange, t.symbol AS token, p.price, p.last_update, p.price_id
FROM lp p
JOIN markets m ON m.market_id = p.market_id
JOIN exchanges e ON e.exchange_id = m.exchange_id
JOIN tokens t ON t.token_id = m.token_id
