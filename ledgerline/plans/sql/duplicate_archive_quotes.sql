-- Coin-days exported more than once.
SELECT coin_id, quote_date, count(*) AS rows FROM daily_quote_archive
GROUP BY coin_id, quote_date HAVING count(*) > 1
