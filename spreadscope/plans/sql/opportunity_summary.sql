-- Saved opportunities per run time and leg-1 token, with best and worst expected profit.
SELECT ao.calculated_at, t.symbol AS token, count(*) AS opportunities,
       max(ao.expected_profit_pct) AS best_profit_pct, min(ao.expected_profit_pct) AS worst_profit_pct
FROM arbitrage_opportunities ao
JOIN markets m ON m.market_id = ao.market1_id
JOIN tokens t ON t.token_id = m.token_id
GROUP BY ao.calculated_at, t.symbol
