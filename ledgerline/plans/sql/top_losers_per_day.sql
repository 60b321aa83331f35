-- needs: top_movers_daily
-- Each day's five biggest 24-hour losers, ties included.
SELECT * FROM top_movers_daily WHERE rank_by_loss <= 5
