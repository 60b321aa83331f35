-- Coin profiles with every empty text value as NULL, nothing trimmed.
SELECT nullif(coin_id, '') AS coin_id, nullif(symbol, '') AS symbol, nullif(coin_name, '') AS coin_name,
       nullif(category, '') AS category, nullif(homepage_url, '') AS homepage_url, genesis_date,
       nullif(hashing_algorithm, '') AS hashing_algorithm, nullif(description, '') AS description,
       is_active, updated_at
FROM coin_profiles
