-- Names and cities in title case and phone numbers in one format.
WITH pieces AS (
    SELECT facility_id,
           regexp_extract_all(
               regexp_replace(COLUMNS(['facility_name', 'city']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
               '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           phone,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM hospitals
)
SELECT facility_id,
       array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN facility_name], '') AS facility_name,
       array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN city], '') AS city,
       if(length(digits) = 10, format('({}) {}-{}', digits[:3], digits[4:6], digits[7:]), phone) AS phone
FROM pieces
