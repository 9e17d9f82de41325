-- Markets with two or more rows flagged current.
SELECT market_id, count(*) AS current_rows FROM funding_rates WHERE is_current GROUP BY market_id HAVING count(*) >= 2
