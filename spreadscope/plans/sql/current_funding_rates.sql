-- The flagged current rate of each listed market.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY effective_from DESC, funding_rate_id DESC) AS rn
    FROM funding_rates WHERE is_current) WHERE rn = 1)
SELECT m.market_id, e.code AS exchange, t.symbol AS token, m.symbol AS market_symbol,
       c.rate_value, c.effective_from, c.funding_rate_id
FROM cur c
JOIN markets m ON m.market_id = c.market_id
JOIN exchanges e ON e.exchange_id = m.exchange_id
JOIN tokens t ON t.token_id = m.token_id
