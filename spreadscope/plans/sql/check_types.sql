-- Feed values that would not fit the stored column types.
SELECT DISTINCT * FROM (
  SELECT 'listing_feed' AS table_name, 'length(' || c || ')' AS rule, CAST(listing_id AS VARCHAR) AS row_key
  FROM (SELECT listing_id, unnest([
      CASE WHEN length(exchange_name) > 100 THEN 'exchange_name' END,
      CASE WHEN length(exchange_code) > 10 THEN 'exchange_code' END,
      CASE WHEN length(api_url) > 255 THEN 'api_url' END,
      CASE WHEN length(token_symbol) > 10 THEN 'token_symbol' END,
      CASE WHEN length(token_name) > 50 THEN 'token_name' END,
      CASE WHEN length(market_symbol) > 20 THEN 'market_symbol' END]) AS c FROM listing_feed) WHERE c IS NOT NULL
  UNION ALL SELECT 'rate_feed', 'overflow(rate_value)', CAST(feed_id AS VARCHAR) FROM rate_feed
  WHERE abs(round(rate_value, 6)) >= 1000
  UNION ALL SELECT 'price_feed', 'overflow(price)', CAST(feed_id AS VARCHAR) FROM price_feed
  WHERE abs(round(price, 8)) >= 1000000000000)
