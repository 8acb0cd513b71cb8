-- The most recently collected row of every key, and how many others the key had.
SELECT *, count(*) OVER same_key - 1 AS removed_rows
FROM visit_metrics
WINDOW same_key AS (PARTITION BY facility_id, upper(measure_id), period_end)
QUALIFY row_number() OVER (same_key ORDER BY collected_at DESC, metric_id DESC) = 1
