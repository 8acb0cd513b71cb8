-- The least-squares line of every series with three periods or more.
-- uses: hospital_score_trend
WITH points AS (
    SELECT *, period_end - max(period_end) OVER (PARTITION BY facility_id, measure_id) AS day
    FROM hospital_score_trend
)
SELECT facility_id, measure_id, count(*) AS periods, max(period_end) AS last_period_end,
       round(365 * regr_slope(avg_score, day), 6) AS slope_per_year,
       round(regr_intercept(avg_score, day) + 91 * regr_slope(avg_score, day), 6) AS forecast_score
FROM points GROUP BY facility_id, measure_id HAVING periods >= 3
