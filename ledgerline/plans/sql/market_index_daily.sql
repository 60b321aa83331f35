-- needs: staged_snapshots
-- An index that starts at 100 and moves by each day's return, weighted by the previous market cap.
WITH usable AS (
    SELECT coin_id, ingestion_date AS day, current_price_usd AS price, market_cap_usd AS cap FROM staged_snapshots
    WHERE coin_id IS NOT NULL AND current_price_usd > 0 AND market_cap_usd > 0
), moves AS (
    SELECT day, price / lag(price) OVER by_day - 1 AS step, lag(cap) OVER by_day AS weight
    FROM usable WINDOW by_day AS (PARTITION BY coin_id ORDER BY day)
), daily AS (
    SELECT day, count(step) AS members, sum(step * weight) / sum(weight) AS day_return FROM moves GROUP BY day
)
SELECT day AS report_date, members, day_return,
       100 * product(1 + coalesce(day_return, 0)) OVER (ORDER BY day) AS index_level
FROM daily
