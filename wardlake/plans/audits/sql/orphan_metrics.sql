-- Facility ids of landed measure records that are not stored.
-- uses: clean_hospitals, clean_metrics
SELECT facility_id, count(*) AS records, min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at,
       EXISTS (SELECT 1 FROM clean_hospitals h WHERE h.facility_id = m.facility_id) AS in_hospital_feed
FROM clean_metrics m ANTI JOIN hospitals USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY facility_id
