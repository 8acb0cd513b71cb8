-- Every metric of a known hospital, with that hospital's columns.
-- uses: shown_metrics, shown_hospitals
SELECT * FROM shown_metrics JOIN shown_hospitals USING (facility_id)
