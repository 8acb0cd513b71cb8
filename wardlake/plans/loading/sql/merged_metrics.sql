-- The metric table after the merge, with the record whose values each inserted row holds.
-- uses: mergeable_metric_records
WITH last_records AS (
    SELECT *, min(place) OVER same_key AS first_place
    FROM mergeable_metric_records
    WINDOW same_key AS (PARTITION BY facility_id, measure_id, period_end, if(period_end IS NULL, place, 0))
    QUALIFY place = max(place) OVER same_key
), matches AS (
    SELECT m.metric_id, m.measure_id AS stored_measure_id, r.*
    FROM visit_metrics m JOIN last_records r
      ON m.facility_id = r.facility_id AND upper(m.measure_id) = r.measure_id AND m.period_end = r.period_end
)
SELECT *, NULL::BIGINT AS inserted_from FROM visit_metrics ANTI JOIN matches USING (metric_id)
UNION ALL
SELECT metric_id, facility_id, pulled_at, stored_measure_id, measure_name, score, number_of_patients,
       number_returned, compared_to_national, period_start, period_end, NULL
FROM matches
UNION ALL
SELECT (SELECT coalesce(max(metric_id), 0) FROM visit_metrics) + row_number() OVER (ORDER BY first_place),
       facility_id, pulled_at, measure_id, measure_name, score, number_of_patients,
       number_returned, compared_to_national, period_start, period_end, record_id
FROM last_records ANTI JOIN matches USING (place)
