-- Profiles whose description is empty after trimming spaces.
SELECT coin_id, description FROM coin_profiles WHERE trim(description, ' ') = ''
