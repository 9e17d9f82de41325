-- Market state derived from the events log by the fixed venue, token and market mapping.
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
  FROM last)
SELECT market_id, exchange, token, rate_value, price FROM state
