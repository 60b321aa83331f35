-- needs: market_dominance
-- Per day: coins, share of the ten largest caps (ties included) and the leading coin.
WITH r AS (
    SELECT report_date, market_cap_usd,
           rank() OVER (PARTITION BY report_date ORDER BY market_cap_usd DESC) AS rk
    FROM market_dominance WHERE market_cap_usd IS NOT NULL
), t AS (
    SELECT report_date, sum(market_cap_usd) AS top_sum FROM r WHERE rk <= 10 GROUP BY 1
), l AS (
    SELECT report_date, coin_id, market_dominance_pct,
           row_number() OVER (PARTITION BY report_date ORDER BY market_cap_usd DESC, coin_id ASC NULLS FIRST) AS rn
    FROM market_dominance WHERE market_cap_usd IS NOT NULL
), g AS (
    SELECT report_date, count(*) AS coins, max(total_market_cap_usd) AS total
    FROM market_dominance GROUP BY 1
)
SELECT g.report_date, g.coins, t.top_sum / NULLIF(g.total, 0) * 100 AS top_ten_share_pct,
       l.coin_id AS leader_coin_id, l.market_dominance_pct AS leader_dominance_pct
FROM g LEFT JOIN t ON g.report_date = t.report_date
LEFT JOIN l ON g.report_date = l.report_date AND l.rn = 1
