-- needs: market_dominance
-- The ten most dominant coin-days; a NULL share sorts first, as the highest value.
SELECT * FROM market_dominance
ORDER BY market_dominance_pct DESC NULLS FIRST, report_date ASC, coin_id ASC NULLS FIRST
LIMIT 10
