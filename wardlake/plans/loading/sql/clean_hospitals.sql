-- Landed hospital records, typed, with the reason for each rejection.
WITH named AS (
    SELECT * EXCLUDE (citytown, telephone_number)
             REPLACE (coalesce(nullif(citytown, ''), city) AS city,
                      coalesce(nullif(telephone_number, ''), phone) AS phone)
    FROM raw_hospitals
), stripped AS (
    SELECT record_id, pulled_at,
           regexp_replace(COLUMNS(* EXCLUDE (record_id, pulled_at)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM named
), present AS (
    SELECT record_id, pulled_at,
           nullif(nullif(nullif(COLUMNS(* EXCLUDE (record_id, pulled_at)), ''), 'N/A'), 'Not Available')
    FROM stripped
), numbers AS (
    SELECT * EXCLUDE (hospital_overall_rating, lat, lng),
           nullif(regexp_extract(COLUMNS(['hospital_overall_rating', 'lat', 'lng']),
                                 '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')
    FROM present
)
SELECT record_id,
       pulled_at,
       facility_id[:10] AS facility_id,
       facility_name[:200] AS facility_name,
       address[:200] AS address,
       city[:100] AS city,
       upper(state[:2]) AS state,
       zip_code[:10] AS zip_code,
       phone[:20] AS phone,
       hospital_type[:100] AS hospital_type,
       CASE WHEN emergency_services ILIKE 'y%' THEN 'Y'
            WHEN emergency_services ILIKE 'n%' THEN 'N' END AS emergency_services,
       CASE WHEN trunc(try_cast(hospital_overall_rating AS DOUBLE)) BETWEEN 1 AND 5
            THEN trunc(hospital_overall_rating::DOUBLE)::INT END AS overall_rating,
       try_cast(lat AS DECIMAL(9, 6)) AS latitude,
       try_cast(lng AS DECIMAL(9, 6)) AS longitude,
       CASE WHEN facility_id IS NULL THEN 'no_key'
            WHEN facility_name IS NULL THEN 'no_name'
            WHEN lat IS NOT NULL AND latitude IS NULL OR lng IS NOT NULL AND longitude IS NULL THEN 'overflow'
       END AS reject_reason
FROM numbers
