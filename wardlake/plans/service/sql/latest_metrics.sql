-- The most recently collected row of every hospital and measure.
-- uses: shown_metrics
SELECT * FROM shown_metrics
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY collected_at DESC, metric_id DESC) = 1
