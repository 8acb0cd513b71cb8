-- The state summary of the merged hospital master.
-- uses: hospital_load
SELECT upper(rtrim(state, ' ')) AS state,
       count(*) AS total_hospitals,
       count(*) FILTER (emergency_services = 'Y') AS with_emergency,
       (round(100 * sum(overall_rating) / count(overall_rating)) / 100)::DECIMAL(4, 2) AS avg_rating,
       count(*) FILTER (overall_rating = 5) AS top_rated_count
FROM hospital_load WHERE state IS NOT NULL GROUP BY 1
