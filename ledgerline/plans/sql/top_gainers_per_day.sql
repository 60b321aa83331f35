-- needs: top_movers_daily
-- Each day's five biggest 24-hour gainers, ties included.
SELECT * FROM top_movers_daily WHERE rank_by_gain <= 5
