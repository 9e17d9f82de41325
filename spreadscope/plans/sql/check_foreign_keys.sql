-- Child rows whose non-null reference has no parent.
SELECT DISTINCT * FROM (
  SELECT 'markets' AS table_name, 'fk(markets.exchange_id)' AS rule, CAST(market_id AS VARCHAR) AS row_key FROM markets c
  WHERE exchange_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exchanges p WHERE p.exchange_id = c.exchange_id)
  UNION ALL SELECT 'markets', 'fk(markets.token_id)', CAST(market_id AS VARCHAR) FROM markets c
  WHERE token_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tokens p WHERE p.token_id = c.token_id)
  UNION ALL SELECT 'funding_rates', 'fk(funding_rates.market_id)', CAST(funding_rate_id AS VARCHAR) FROM funding_rates c
  WHERE market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets p WHERE p.market_id = c.market_id)
  UNION ALL SELECT 'market_prices', 'fk(market_prices.market_id)', CAST(price_id AS VARCHAR) FROM market_prices c
  WHERE market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets p WHERE p.market_id = c.market_id)
  UNION ALL SELECT 'arbitrage_opportunities', 'fk(arbitrage_opportunities.market1_id)', CAST(arbitrage_id AS VARCHAR)
  FROM arbitrage_opportunities c
  WHERE market1_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets p WHERE p.market_id = c.market1_id)
  UNION ALL SELECT 'arbitrage_opportunities', 'fk(arbitrage_opportunities.market2_id)', CAST(arbitrage_id AS VARCHAR)
  FROM arbitrage_opportunities c
  WHERE market2_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets p WHERE p.market_id = c.market2_id))
