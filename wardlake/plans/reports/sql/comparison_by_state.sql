-- Results per state and national comparison.
-- uses: hospital_metrics
SELECT state,
       count(*) FILTER (compared_to_national = 'Better') AS better_count,
       count(*) FILTER (compared_to_national = 'Same') AS same_count,
       count(*) FILTER (compared_to_national = 'Worse') AS worse_count,
       count(*) FILTER (compared_to_national = 'Not Available') AS not_available_count,
       count(*) - better_count - same_count - worse_count - not_available_count AS unlabelled_count
FROM hospital_metrics GROUP BY state
