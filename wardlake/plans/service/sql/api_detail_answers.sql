-- The answer to every hospital lookup.
-- uses: validated_requests, shown_hospitals
SELECT request_id, status, h.*
FROM validated_requests r LEFT JOIN shown_hospitals h ON h.facility_id = if(status = 200, r.facility_id, NULL)
WHERE route = 'detail'
