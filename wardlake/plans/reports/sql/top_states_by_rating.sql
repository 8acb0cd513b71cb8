-- The fifteen states with the highest mean rating.
-- uses: shown_hospitals
SELECT (row_number() OVER (ORDER BY avg(overall_rating) DESC, state))::INT AS row_no,
       state, avg(overall_rating) AS avg_rating, count(overall_rating) AS rated_hospitals,
       count(*) AS total_hospitals
FROM shown_hospitals WHERE state IS NOT NULL
GROUP BY state HAVING rated_hospitals > 0
QUALIFY row_no <= 15
