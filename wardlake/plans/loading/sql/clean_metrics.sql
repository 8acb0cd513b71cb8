-- Landed measure records, typed, with the reason for each rejection.
-- uses: parsed_metric_fields
WITH typed AS (
    SELECT *,
           try_cast(score AS DECIMAL(8, 2)) AS typed_score,
           try_cast(trunc(try_cast(number_of_patients AS DOUBLE)) AS INT) AS patients,
           try_cast(trunc(try_cast(any_returned AS DOUBLE)) AS INT) AS returned
    FROM parsed_metric_fields
)
SELECT record_id,
       pulled_at,
       facility_id[:10] AS facility_id,
       upper(measure_id[:50]) AS measure_id,
       measure_name[:300] AS measure_name,
       typed_score AS score,
       patients AS number_of_patients,
       returned AS number_returned,
       CASE WHEN regexp_matches(phrase, 'fewer|better|lower') THEN 'Better'
            WHEN regexp_matches(phrase, 'no different') THEN 'Same'
            WHEN regexp_matches(phrase, 'more|worse|higher') THEN 'Worse'
            WHEN regexp_matches(phrase, 'average|same') THEN 'Same'
            WHEN regexp_matches(phrase, 'not available|too small|not applicable') THEN 'Not Available'
       END AS compared_to_national,
       try_strptime(start_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS period_start,
       try_strptime(end_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS period_end,
       CASE WHEN facility_id IS NULL OR measure_id IS NULL THEN 'no_key'
            WHEN score IS NOT NULL AND typed_score IS NULL
              OR number_of_patients IS NOT NULL AND patients IS NULL
              OR any_returned IS NOT NULL AND returned IS NULL THEN 'overflow'
       END AS reject_reason
FROM typed
