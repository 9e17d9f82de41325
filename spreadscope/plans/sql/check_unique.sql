-- Rows whose primary or unique key value occurs more than once.
SELECT DISTINCT * FROM (
  SELECT 'exchanges' AS table_name, 'primary_key' AS rule, CAST(exchange_id AS VARCHAR) AS row_key FROM exchanges
  WHERE exchange_id IN (SELECT exchange_id FROM exchanges GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'exchanges', 'unique(name)', CAST(exchange_id AS VARCHAR) FROM exchanges
  WHERE name IN (SELECT name FROM exchanges WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'exchanges', 'unique(code)', CAST(exchange_id AS VARCHAR) FROM exchanges
  WHERE code IN (SELECT code FROM exchanges WHERE code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'tokens', 'primary_key', CAST(token_id AS VARCHAR) FROM tokens
  WHERE token_id IN (SELECT token_id FROM tokens GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'tokens', 'unique(symbol)', CAST(token_id AS VARCHAR) FROM tokens
  WHERE symbol IN (SELECT symbol FROM tokens WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'markets', 'primary_key', CAST(market_id AS VARCHAR) FROM markets
  WHERE market_id IN (SELECT market_id FROM markets GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'markets', 'unique(exchange_id,token_id)', CAST(market_id AS VARCHAR) FROM markets
  WHERE (exchange_id, token_id) IN (SELECT (exchange_id, token_id) FROM markets
    WHERE exchange_id IS NOT NULL AND token_id IS NOT NULL GROUP BY exchange_id, token_id HAVING count(*) > 1)
  UNION ALL SELECT 'markets', 'unique(exchange_id,symbol)', CAST(market_id AS VARCHAR) FROM markets
  WHERE (exchange_id, symbol) IN (SELECT (exchange_id, symbol) FROM markets
    WHERE exchange_id IS NOT NULL AND symbol IS NOT NULL GROUP BY exchange_id, symbol HAVING count(*) > 1)
  UNION ALL SELECT 'funding_rates', 'primary_key', CAST(funding_rate_id AS VARCHAR) FROM funding_rates
  WHERE funding_rate_id IN (SELECT funding_rate_id FROM funding_rates GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'funding_rates', 'unique(market_id,effective_from)', CAST(funding_rate_id AS VARCHAR) FROM funding_rates
  WHERE (market_id, effective_from) IN (SELECT (market_id, effective_from) FROM funding_rates
    WHERE market_id IS NOT NULL AND effective_from IS NOT NULL GROUP BY market_id, effective_from HAVING count(*) > 1)
  UNION ALL SELECT 'market_prices', 'primary_key', CAST(price_id AS VARCHAR) FROM market_prices
  WHERE price_id IN (SELECT price_id FROM market_prices GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'market_prices', 'unique(market_id,last_update)', CAST(price_id AS VARCHAR) FROM market_prices
  WHERE (market_id, last_update) IN (SELECT (market_id, last_update) FROM market_prices
    WHERE market_id IS NOT NULL AND last_update IS NOT NULL GROUP BY market_id, last_update HAVING count(*) > 1)
  UNION ALL SELECT 'arbitrage_opportunities', 'primary_key', CAST(arbitrage_id AS VARCHAR) FROM arbitrage_opportunities
  WHERE arbitrage_id IN (SELECT arbitrage_id FROM arbitrage_opportunities GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'arbitrage_opportunities', 'unique(market1_id,market2_id,calculated_at)', CAST(arbitrage_id AS VARCHAR)
  FROM arbitrage_opportunities
  WHERE (market1_id, market2_id, calculated_at) IN (SELECT (market1_id, market2_id, calculated_at) FROM arbitrage_opportunities
    WHERE market1_id IS NOT NULL AND market2_id IS NOT NULL AND calculated_at IS NOT NULL
    GROUP BY market1_id, market2_id, calculated_at HAVING count(*) > 1))
