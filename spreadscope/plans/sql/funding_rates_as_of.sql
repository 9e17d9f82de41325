-- The version whose half-open period contains 2026-05-20 12:00 UTC, per listed market.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY effective_from DESC, funding_rate_id DESC) AS rn
    FROM funding_rates
    WHERE effective_from <= TIMESTAMPTZ '2026-05-20 12:00:00+00'
      AND (effective_to IS NULL OR effective_to > TIMESTAMPTZ '2026-05-20 12:00:00+00')) WHERE rn = 1)
SELECT m.market_id, e.code AS exchange, t.symbol AS token, v.rate_value, v.effective_from, v.funding_rate_id
FROM v
JOIN markets m ON m.market_id = v.market_id
JOIN exchanges e ON e.exchange_id = m.exchange_id
JOIN tokens t ON t.token_id = m.token_id
