-- Results labelled Worse at children's hospitals, per measure, as values that JSON can hold.
-- uses: hospital_metrics
SELECT measure_id, count(*) AS record_count, max(score)::DOUBLE AS max_score,
       max(period_end)::VARCHAR AS last_period_end
FROM hospital_metrics
WHERE compared_to_national = 'Worse' AND contains(lower(facility_name), 'children''s')
GROUP BY measure_id
