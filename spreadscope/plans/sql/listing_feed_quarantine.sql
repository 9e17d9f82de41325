-- First broken rule of each distinct listing.
WITH m AS (SELECT DISTINCT ON (listing_id) * FROM listing_feed),
r AS (
  SELECT listing_id, CASE
    WHEN exchange_code IS NULL THEN 'null_exchange_code'
    WHEN token_name IS NULL THEN 'null_token_name'
    WHEN length(exchange_name) > 100 THEN 'length(exchange_name)'
    WHEN length(exchange_code) > 10 THEN 'length(exchange_code)'
    WHEN length(api_url) > 255 THEN 'length(api_url)'
    WHEN length(token_symbol) > 10 THEN 'length(token_symbol)'
    WHEN length(token_name) > 50 THEN 'length(token_name)'
    WHEN length(market_symbol) > 20 THEN 'length(market_symbol)'
    WHEN asset_type IS NOT NULL AND asset_type NOT IN ('coin', 'stablecoin', 'token') THEN 'asset_type'
    WHEN funding_interval NOT IN (1, 4, 8, 12, 24) THEN 'funding_interval' END AS rule
  FROM m)
SELECT listing_id, rule FROM r WHERE rule IS NOT NULL
