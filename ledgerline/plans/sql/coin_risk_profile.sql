-- needs: staged_snapshots
-- Return, volatility and deepest fall of each coin's price over its staged days.
WITH priced AS (
    SELECT coin_id, ingestion_date AS day, current_price_usd AS price FROM staged_snapshots
    WHERE coin_id IS NOT NULL AND current_price_usd > 0
), steps AS (
    SELECT *, price / lag(price) OVER by_day - 1 AS step, 1 - price / max(price) OVER by_day AS fall
    FROM priced WINDOW by_day AS (PARTITION BY coin_id ORDER BY day)
)
SELECT coin_id, count(*) AS days, arg_max(price, day) / arg_min(price, day) - 1 AS total_return,
       CASE WHEN count(step) > 1 THEN stddev_samp(step) END AS volatility, max(fall) AS max_drawdown
FROM steps GROUP BY coin_id
