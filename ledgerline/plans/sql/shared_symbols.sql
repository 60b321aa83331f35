-- Ticker symbols used by more than one profile, compared exactly.
SELECT symbol, count(*) AS rows FROM coin_profiles WHERE symbol IS NOT NULL
GROUP BY symbol HAVING count(*) > 1
