-- Coin profiles without description and update time, columns prefixed profile_.
SELECT coin_id AS profile_coin_id, symbol AS profile_symbol, coin_name AS profile_coin_name,
       category AS profile_category, homepage_url AS profile_homepage_url,
       genesis_date AS profile_genesis_date, hashing_algorithm AS profile_hashing_algorithm,
       is_active AS profile_is_active
FROM coin_profiles
