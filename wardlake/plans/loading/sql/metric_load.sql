-- The metric table after the landed records are merged into it.
-- uses: merged_metrics
SELECT * EXCLUDE (inserted_from) FROM merged_metrics
