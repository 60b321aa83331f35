-- needs: staged_snapshots
-- Per day and category slug: coins, their summed cap and its share of the day.
WITH p AS (
    SELECT coin_id,
           coalesce(regexp_replace(regexp_replace(regexp_replace(lower(category), '[ \-]+', '_', 'g'),
                    '[^a-z0-9_]', '', 'g'), '^([0-9])', '_\1'), '') AS slug
    FROM coin_profiles
), r AS (
    SELECT s.ingestion_date, p.slug AS category_slug, s.market_cap_usd
    FROM staged_snapshots s LEFT JOIN p ON s.coin_id = p.coin_id
), g AS (
    SELECT ingestion_date, category_slug, count(*) AS coins, sum(market_cap_usd) AS market_cap_usd
    FROM r GROUP BY ingestion_date, category_slug
), t AS (
    SELECT ingestion_date, sum(market_cap_usd) AS total FROM g GROUP BY 1
)
SELECT g.ingestion_date, g.category_slug, g.coins, g.market_cap_usd,
       CAST(round(CAST(CAST(g.market_cap_usd / NULLIF(t.total, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS share_pct
FROM g JOIN t ON g.ingestion_date = t.ingestion_date
