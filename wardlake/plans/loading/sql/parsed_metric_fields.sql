-- Landed measure records with stripped text, and with numbers and dates kept only where well formed.
WITH stripped AS (
    SELECT record_id, pulled_at,
           regexp_replace(COLUMNS(* EXCLUDE (record_id, pulled_at)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM (SELECT *, coalesce(number_returned, number_of_patients_returned) AS any_returned FROM raw_metrics)
)
SELECT record_id,
       pulled_at,
       nullif(nullif(nullif(COLUMNS(['facility_id', 'measure_id', 'measure_name']), ''), 'N/A'),
              'Not Available'),
       nullif(regexp_extract(COLUMNS(['score', 'number_of_patients', 'number_returned', 'any_returned']),
                             '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), ''),
       regexp_extract(COLUMNS(['start_date', 'end_date']), '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)$'),
       lower(compared_to_national) AS phrase
FROM stripped
