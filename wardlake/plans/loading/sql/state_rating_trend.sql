-- The hospital master rebuilt as of every pull, and summed up by state.
-- uses: clean_hospitals
WITH versions AS (
    SELECT facility_id, state, overall_rating, '-infinity'::TIMESTAMP AS since, 0 AS record_id FROM hospitals
    UNION ALL
    SELECT facility_id, state, overall_rating, pulled_at, record_id FROM clean_hospitals
    WHERE reject_reason IS NULL
), masters AS (
    SELECT pulled_at, upper(rtrim(state, ' ')) AS state, overall_rating
    FROM (SELECT DISTINCT pulled_at FROM raw_hospitals) JOIN versions ON since <= pulled_at
    QUALIFY row_number() OVER (PARTITION BY pulled_at, facility_id ORDER BY since DESC, record_id DESC) = 1
)
SELECT pulled_at, state, count(*) AS total_hospitals, count(overall_rating) AS rated_hospitals,
       avg(overall_rating) AS avg_rating
FROM masters WHERE state IS NOT NULL GROUP BY ALL
