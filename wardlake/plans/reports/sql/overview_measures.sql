-- The ten national overview measures.
SELECT count(*) AS total_hospitals,
       avg(overall_rating) AS avg_rating,
       100 * count(*) FILTER (emergency_services = 'Y') / nullif(count(*), 0) AS emergency_pct,
       count(*) FILTER (overall_rating = 5) AS top_rated,
       count(*) FILTER (overall_rating IS NULL) AS unrated,
       count(*) FILTER (overall_rating = 1) AS rating_1,
       count(*) FILTER (overall_rating = 2) AS rating_2,
       count(*) FILTER (overall_rating = 3) AS rating_3,
       count(*) FILTER (overall_rating = 4) AS rating_4,
       count(*) FILTER (overall_rating = 5) AS rating_5
FROM hospitals
