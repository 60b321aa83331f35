-- needs: staged_snapshots
-- Coin frequency pairs present in one of staging and archive only.
WITH a AS (SELECT coin_id AS value, count(*) AS num_rows FROM staged_snapshots GROUP BY 1),
b AS (SELECT coin_id AS value, count(*) AS num_rows FROM daily_quote_archive GROUP BY 1)
SELECT * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
