-- Directed same-token pairs of the events-derived market state, exact metrics rounded half away.
WITH ev AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value, props,
         CAST(regexp_extract(props, '^\{"k": ([0-9]{1,2})\}$', 1) AS INTEGER) AS k
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(props, '\{"k": [0-9]{1,2}\}')),
venue AS (
  SELECT event_type, row_number() OVER (ORDER BY event_type) AS exchange_id, upper(event_type) AS exchange
  FROM (SELECT DISTINCT event_type FROM ev)),
last AS (
  SELECT * FROM (
    SELECT ev.*, venue.exchange_id, venue.exchange,
           row_number() OVER (PARTITION BY venue.exchange_id, ev.user_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM ev JOIN venue USING (event_type) WHERE venue.exchange <> 'ERROR') WHERE rn = 1),
state AS (
  SELECT CAST((exchange_id - 1) * 1000000 + user_id + 1 AS BIGINT) AS market_id, exchange,
         'T' || lpad(CAST(user_id AS VARCHAR), 6, '0') AS token,
         CAST((k - 50) * 0.00001 AS DECIMAL(9,6)) AS rate_value,
         CAST(100 + (user_id % 50) + 0.001 * round(CAST(CAST(value AS VARCHAR) AS DECIMAL(20,6)), 2) AS DECIMAL(20,8)) AS price
  FROM last),
s AS (SELECT *, CAST(price * 100000000 AS HUGEINT) AS units FROM state),
x AS (
  SELECT s1.token, s1.market_id AS market1_id, s2.market_id AS market2_id,
         s1.exchange AS market1_exchange, s2.exchange AS market2_exchange,
         s1.rate_value AS funding_rate1, s2.rate_value AS funding_rate2, s1.price AS price1, s2.price AS price2,
         s1.units AS a, (s2.units - s1.units) * 100000000 AS n,
         CAST((s2.rate_value - s1.rate_value) * 1000000 AS HUGEINT) * 100 * s1.units
           - abs(s2.units - s1.units) * 100000000 AS g
  FROM s s1 JOIN s s2 ON s1.token = s2.token AND s1.market_id <> s2.market_id
  WHERE s2.rate_value > s1.rate_value)
SELECT token, market1_id, market2_id, market1_exchange, market2_exchange, funding_rate1, funding_rate2, price1, price2,
       CAST(funding_rate2 - funding_rate1 AS DECIMAL(10,6)) AS funding_spread,
       CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((2 * abs(n) + a) // (2 * a)) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS price_spread_pct,
       CAST((CASE WHEN g < 0 THEN -1 ELSE 1 END) * ((2 * abs(g) + a) // (2 * a)) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS expected_profit_pct
FROM x
