-- The hospital master after a merge that skips unchanged hospitals, with the action on each.
-- uses: last_hospital_records
WITH actions AS (
    SELECT coalesce(h.facility_id, r.facility_id) AS facility_id,
           CASE WHEN h.facility_id IS NULL THEN 'inserted'
                WHEN r.facility_id IS NULL THEN 'absent'
                WHEN lower(h.facility_name) <> lower(r.facility_name)
                  OR h.overall_rating IS DISTINCT FROM r.overall_rating
                  OR h.emergency_services IS DISTINCT FROM r.emergency_services THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM hospitals h FULL JOIN last_hospital_records r ON h.facility_id = r.facility_id
)
SELECT * FROM last_hospital_records JOIN actions USING (facility_id) WHERE action IN ('inserted', 'updated')
UNION ALL BY NAME
SELECT * FROM hospitals JOIN actions USING (facility_id) WHERE action IN ('unchanged', 'absent')
