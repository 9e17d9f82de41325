-- Every market whose venue and token resolve.
SELECT m.market_id, e.code AS exchange, t.symbol AS token, m.symbol AS market_symbol, m.funding_interval
FROM markets m
JOIN exchanges e ON e.exchange_id = m.exchange_id
JOIN tokens t ON t.token_id = m.token_id
