-- Ids after the largest stored price id, in (sent_at, feed_id) order, one per message.
SELECT feed_id, (SELECT coalesce(max(price_id), 0) FROM market_prices)
       + row_number() OVER (ORDER BY sent_at, feed_id) AS new_id
FROM (SELECT DISTINCT ON (feed_id) feed_id, sent_at FROM price_feed)
