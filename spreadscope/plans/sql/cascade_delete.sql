-- Rows removed with venue NUVOLA and token ZELQ, including dependants on either opportunity leg.
WITH gx AS (SELECT exchange_id FROM exchanges WHERE code IN ('NUVOLA')),
gt AS (SELECT token_id FROM tokens WHERE symbol IN ('ZELQ')),
gm AS (SELECT market_id FROM markets WHERE exchange_id IN (SELECT exchange_id FROM gx)
       OR token_id IN (SELECT token_id FROM gt))
SELECT DISTINCT * FROM (
  SELECT 'exchanges' AS table_name, CAST(exchange_id AS VARCHAR) AS row_key FROM exchanges
  WHERE exchange_id IN (SELECT exchange_id FROM gx)
  UNION ALL SELECT 'tokens', CAST(token_id AS VARCHAR) FROM tokens WHERE token_id IN (SELECT token_id FROM gt)
  UNION ALL SELECT 'markets', CAST(market_id AS VARCHAR) FROM markets WHERE market_id IN (SELECT market_id FROM gm)
  UNION ALL SELECT 'funding_rates', CAST(funding_rate_id AS VARCHAR) FROM funding_rates
  WHERE market_id IN (SELECT market_id FROM gm)
  UNION ALL SELECT 'market_prices', CAST(price_id AS VARCHAR) FROM market_prices
  WHERE market_id IN (SELECT market_id FROM gm)
  UNION ALL SELECT 'arbitrage_opportunities', CAST(arbitrage_id AS VARCHAR) FROM arbitrage_opportunities
  WHERE market1_id IN (SELECT market_id FROM gm) OR market2_id IN (SELECT market_id FROM gm))
