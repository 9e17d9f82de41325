-- Rows and distinct non-null first-column values of each table.
SELECT 'exchanges' AS table_name, count(*) AS row_count, count(DISTINCT exchange_id) AS distinct_first FROM exchanges
UNION ALL SELECT 'tokens', count(*), count(DISTINCT token_id) FROM tokens
UNION ALL SELECT 'markets', count(*), count(DISTINCT market_id) FROM markets
UNION ALL SELECT 'funding_rates', count(*), count(DISTINCT funding_rate_id) FROM funding_rates
UNION ALL SELECT 'market_prices', count(*), count(DISTINCT price_id) FROM market_prices
UNION ALL SELECT 'arbitrage_opportunities', count(*), count(DISTINCT arbitrage_id) FROM arbitrage_opportunities
UNION ALL SELECT 'rate_feed', count(*), count(DISTINCT feed_id) FROM rate_feed
UNION ALL SELECT 'price_feed', count(*), count(DISTINCT feed_id) FROM price_feed
UNION ALL SELECT 'listing_feed', count(*), count(DISTINCT listing_id) FROM listing_feed
