-- The entries of the dashboard's eight sections.
-- uses: state_summary, timed_runs
WITH headlines AS (
    SELECT count(*) AS total,
           count(*) FILTER (emergency_services = 'Y') AS with_emergency,
           count(*) FILTER (overall_rating = 5) AS top_rated,
           (round(100 * sum(overall_rating) / count(overall_rating)) / 100)::DECIMAL(4, 2) AS avg_rating
    FROM hospitals WHERE state IS NOT NULL
), entries(section, entry_no, label, n, avg_rating) AS (
    SELECT 'kpi', 1, 'total_hospitals', total, avg_rating FROM headlines
    UNION ALL SELECT 'kpi', 2, 'with_emergency', with_emergency, NULL FROM headlines
    UNION ALL SELECT 'kpi', 3, 'top_rated', top_rated, NULL FROM headlines
    UNION ALL SELECT 'metrics_count', 1, NULL, count(*), NULL FROM visit_metrics
    UNION ALL
    SELECT 'rating_dist', rank() OVER (ORDER BY overall_rating), overall_rating::VARCHAR, count(*), NULL
    FROM hospitals WHERE overall_rating IS NOT NULL GROUP BY overall_rating
    UNION ALL
    SELECT 'emergency_dist', rank() OVER (ORDER BY emergency_services), emergency_services, count(*), NULL
    FROM hospitals WHERE emergency_services IS NOT NULL GROUP BY emergency_services
    UNION ALL
    SELECT 'top_states', rank() OVER (ORDER BY total_hospitals DESC, state) AS place, state,
           total_hospitals, avg_rating
    FROM state_summary QUALIFY place <= 20
    UNION ALL
    SELECT 'hospital_types', rank() OVER (ORDER BY count(*) DESC, kind), kind, count(*), NULL
    FROM (SELECT upper(rtrim(hospital_type, ' ')) AS kind FROM hospitals) WHERE kind IS NOT NULL GROUP BY kind
    UNION ALL
    SELECT 'national_comparison', rank() OVER (ORDER BY count(*) DESC, compared_to_national),
           compared_to_national, count(*), NULL
    FROM visit_metrics WHERE compared_to_national IS NOT NULL GROUP BY compared_to_national
    UNION ALL SELECT 'etl_log', row_no, status, log_id, NULL FROM timed_runs WHERE row_no <= 8
)
SELECT * REPLACE (entry_no::INT AS entry_no) FROM entries
