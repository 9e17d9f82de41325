-- Rate versions whose flag disagrees with their period, or that overlap or leave gaps.
WITH v AS (
  SELECT *,
    max(CASE WHEN effective_to IS NULL THEN 1 ELSE 0 END) OVER w_before AS earlier_open,
    max(effective_to) OVER w_before AS earlier_end,
    lead(effective_from) OVER w AS next_from
  FROM funding_rates
  WINDOW w AS (PARTITION BY market_id ORDER BY effective_from, funding_rate_id),
         w_before AS (PARTITION BY market_id ORDER BY effective_from, funding_rate_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT funding_rate_id, market_id, 'flag_mismatch' AS rule FROM v
WHERE (is_current AND effective_to IS NOT NULL) OR (NOT coalesce(is_current, FALSE) AND effective_to IS NULL)
UNION ALL SELECT funding_rate_id, market_id, 'overlap' FROM v
WHERE earlier_open = 1 OR earlier_end > effective_from
UNION ALL SELECT funding_rate_id, market_id, 'gap' FROM v
WHERE effective_to IS NOT NULL AND effective_to < next_from
