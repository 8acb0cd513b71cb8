-- Emergency hospitals ranked within their state, beside figures for the whole state.
-- uses: shown_hospitals
WITH statewide AS (
    SELECT *,
           count(*) OVER same_state AS state_hospitals,
           avg(overall_rating) OVER same_state AS state_avg_rating,
           avg(if(emergency_services = 'Y', 100, 0)) OVER same_state AS state_emergency_pct
    FROM shown_hospitals
    WINDOW same_state AS (PARTITION BY state)
)
SELECT facility_id, state,
       row_number() OVER (PARTITION BY state ORDER BY overall_rating DESC NULLS LAST, facility_id) AS row_no,
       facility_name, city, hospital_type, overall_rating, emergency_services,
       state_hospitals, state_avg_rating, state_emergency_pct
FROM statewide WHERE emergency_services = 'Y'
