-- Hospitals with their state in upper case and unpadded.
SELECT * REPLACE (upper(rtrim(state, ' ')) AS state, overall_rating::INT AS overall_rating) FROM hospitals
