-- Rows breaking a declared check; a rule evaluating to null passes.
SELECT DISTINCT * FROM (
  SELECT 'tokens' AS table_name, 'asset_type' AS rule, CAST(token_id AS VARCHAR) AS row_key FROM tokens
  WHERE NOT coalesce(asset_type IS NULL OR asset_type IN ('coin', 'stablecoin', 'token'), TRUE)
  UNION ALL SELECT 'markets', 'funding_interval', CAST(market_id AS VARCHAR) FROM markets
  WHERE NOT coalesce(funding_interval IN (1, 4, 8, 12, 24), TRUE)
  UNION ALL SELECT 'funding_rates', 'period', CAST(funding_rate_id AS VARCHAR) FROM funding_rates
  WHERE NOT coalesce(effective_to IS NULL OR effective_to > effective_from, TRUE)
  UNION ALL SELECT 'funding_rates', 'rate_range', CAST(funding_rate_id AS VARCHAR) FROM funding_rates
  WHERE NOT coalesce(rate_value BETWEEN -1 AND 1, TRUE)
  UNION ALL SELECT 'market_prices', 'price_positive', CAST(price_id AS VARCHAR) FROM market_prices
  WHERE NOT coalesce(price > 0, TRUE)
  UNION ALL SELECT 'arbitrage_opportunities', 'different_markets', CAST(arbitrage_id AS VARCHAR) FROM arbitrage_opportunities
  WHERE NOT coalesce(market1_id <> market2_id, TRUE))
