-- Saved opportunities against their own inputs and their legs' markets; exact integer arithmetic.
WITH o AS (
  SELECT ao.*, m1.market_id IS NOT NULL AS known1, m2.market_id IS NOT NULL AS known2,
         m1.token_id AS token1, m2.token_id AS token2,
         CAST(price1 * 100000000 AS HUGEINT) AS a, CAST(price2 * 100000000 AS HUGEINT) AS b,
         CAST((funding_rate2 - funding_rate1) * 1000000 AS HUGEINT) AS g
  FROM arbitrage_opportunities ao
  LEFT JOIN markets m1 ON m1.market_id = ao.market1_id
  LEFT JOIN markets m2 ON m2.market_id = ao.market2_id),
x AS (
  SELECT *, (b - a) * 100000000 AS n, g * 100 * a - abs(b - a) * 100000000 AS p FROM o)
SELECT DISTINCT * FROM (
  SELECT arbitrage_id, 'unknown_leg' AS rule FROM x WHERE NOT known1 OR NOT known2
  UNION ALL SELECT arbitrage_id, 'cross_token' FROM x WHERE known1 AND known2 AND token1 IS DISTINCT FROM token2
  UNION ALL SELECT arbitrage_id, 'same_market' FROM x WHERE market1_id = market2_id
  UNION ALL SELECT arbitrage_id, 'spread' FROM x WHERE funding_spread <> funding_rate2 - funding_rate1
  UNION ALL SELECT arbitrage_id, 'price_spread' FROM x WHERE a > 0 AND price_spread_pct <>
    CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((2 * abs(n) + a) // (2 * a)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))
  UNION ALL SELECT arbitrage_id, 'profit' FROM x WHERE a > 0 AND expected_profit_pct <>
    CAST((CASE WHEN p < 0 THEN -1 ELSE 1 END) * ((2 * abs(p) + a) // (2 * a)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))
  UNION ALL SELECT arbitrage_id, 'not_long_short' FROM x WHERE NOT (funding_rate2 > funding_rate1))
