-- Nulls in required columns of the stored tables.
SELECT DISTINCT * FROM (
  SELECT 'exchanges' AS table_name, 'not_null(' || c || ')' AS rule, CAST(exchange_id AS VARCHAR) AS row_key
  FROM (SELECT exchange_id, unnest([CASE WHEN exchange_id IS NULL THEN 'exchange_id' END,
        CASE WHEN name IS NULL THEN 'name' END, CASE WHEN code IS NULL THEN 'code' END]) AS c FROM exchanges) WHERE c IS NOT NULL
  UNION ALL SELECT 'tokens', 'not_null(' || c || ')', CAST(token_id AS VARCHAR)
  FROM (SELECT token_id, unnest([CASE WHEN token_id IS NULL THEN 'token_id' END,
        CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN name IS NULL THEN 'name' END]) AS c FROM tokens) WHERE c IS NOT NULL
  UNION ALL SELECT 'markets', 'not_null(' || c || ')', CAST(market_id AS VARCHAR)
  FROM (SELECT market_id, unnest([CASE WHEN market_id IS NULL THEN 'market_id' END,
        CASE WHEN exchange_id IS NULL THEN 'exchange_id' END, CASE WHEN token_id IS NULL THEN 'token_id' END,
        CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN funding_interval IS NULL THEN 'funding_interval' END]) AS c
        FROM markets) WHERE c IS NOT NULL
  UNION ALL SELECT 'funding_rates', 'not_null(' || c || ')', CAST(funding_rate_id AS VARCHAR)
  FROM (SELECT funding_rate_id, unnest([CASE WHEN funding_rate_id IS NULL THEN 'funding_rate_id' END,
        CASE WHEN market_id IS NULL THEN 'market_id' END, CASE WHEN rate_value IS NULL THEN 'rate_value' END,
        CASE WHEN effective_from IS NULL THEN 'effective_from' END, CASE WHEN is_current IS NULL THEN 'is_current' END]) AS c
        FROM funding_rates) WHERE c IS NOT NULL
  UNION ALL SELECT 'market_prices', 'not_null(' || c || ')', CAST(price_id AS VARCHAR)
  FROM (SELECT price_id, unnest([CASE WHEN price_id IS NULL THEN 'price_id' END,
        CASE WHEN market_id IS NULL THEN 'market_id' END, CASE WHEN price IS NULL THEN 'price' END,
        CASE WHEN last_update IS NULL THEN 'last_update' END]) AS c FROM market_prices) WHERE c IS NOT NULL
  UNION ALL SELECT 'arbitrage_opportunities', 'not_null(' || c || ')', CAST(arbitrage_id AS VARCHAR)
  FROM (SELECT arbitrage_id, unnest([CASE WHEN arbitrage_id IS NULL THEN 'arbitrage_id' END,
        CASE WHEN market1_id IS NULL THEN 'market1_id' END, CASE WHEN market2_id IS NULL THEN 'market2_id' END,
        CASE WHEN calculated_at IS NULL THEN 'calculated_at' END, CASE WHEN funding_rate1 IS NULL THEN 'funding_rate1' END,
        CASE WHEN funding_rate2 IS NULL THEN 'funding_rate2' END, CASE WHEN price1 IS NULL THEN 'price1' END,
        CASE WHEN price2 IS NULL THEN 'price2' END, CASE WHEN funding_spread IS NULL THEN 'funding_spread' END,
        CASE WHEN price_spread_pct IS NULL THEN 'price_spread_pct' END,
        CASE WHEN expected_profit_pct IS NULL THEN 'expected_profit_pct' END]) AS c FROM arbitrage_opportunities) WHERE c IS NOT NULL)
