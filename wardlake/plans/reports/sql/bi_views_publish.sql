-- The row count and control total of each report view.
-- uses: state_summary, hospital_metrics, timed_runs
WITH totals(view_name, row_count, total) AS (
    SELECT 'hospital_overview', count(*), sum(overall_rating)::DECIMAL(28, 2) FROM hospitals
    UNION ALL SELECT 'state_summary', count(*), sum(with_emergency)::DECIMAL(28, 2) FROM state_summary
    UNION ALL SELECT 'metrics_quality', count(*), sum(score)::DECIMAL(28, 2) FROM hospital_metrics
    UNION ALL SELECT 'etl_operations', count(*), sum(duration_sec)::DECIMAL(28, 2) FROM timed_runs
)
SELECT view_name, row_count, coalesce(total, 0) AS control_total FROM totals
