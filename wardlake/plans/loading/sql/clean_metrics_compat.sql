-- Counts and comparison labels under the old loader's rules, and whether today's differ.
-- uses: parsed_metric_fields, clean_metrics
WITH legacy AS (
    SELECT record_id,
           CASE WHEN trunc(try_cast(number_of_patients AS DOUBLE)) BETWEEN 1 AND 5
                THEN trunc(number_of_patients::DOUBLE)::INT END AS number_of_patients,
           CASE WHEN trunc(try_cast(number_returned AS DOUBLE)) BETWEEN 1 AND 5
                THEN trunc(number_returned::DOUBLE)::INT END AS number_returned,
           CASE WHEN regexp_matches(phrase, 'fewer|better|lower') THEN 'Better'
                WHEN regexp_matches(phrase, 'average|same|no different') THEN 'Same'
                WHEN regexp_matches(phrase, 'more|worse|higher') THEN 'Worse'
                WHEN regexp_matches(phrase, 'not available|too small|not applicable') THEN 'Not Available'
           END AS compared_to_national
    FROM parsed_metric_fields
)
SELECT legacy.*,
       legacy.number_of_patients IS DISTINCT FROM today.number_of_patients
       OR legacy.number_returned IS DISTINCT FROM today.number_returned
       OR legacy.compared_to_national IS DISTINCT FROM today.compared_to_national AS differs
FROM legacy JOIN clean_metrics today USING (record_id)
