-- Missing, placeholder and filled values of every source field per pull.
WITH cells AS (
    SELECT 'hospitals' AS dataset, *
    FROM raw_hospitals UNPIVOT INCLUDE NULLS (sent FOR field IN (COLUMNS(* EXCLUDE (record_id, pulled_at))))
    UNION ALL
    SELECT 'metrics', *
    FROM raw_metrics UNPIVOT INCLUDE NULLS (sent FOR field IN (COLUMNS(* EXCLUDE (record_id, pulled_at))))
), judged AS (
    SELECT *, regexp_replace(sent, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS core,
           core IN ('', 'N/A', 'Not Available') AS is_placeholder
    FROM cells
)
SELECT dataset, pulled_at, field, count(*) AS records,
       count(*) FILTER (sent IS NULL) AS missing,
       count(*) FILTER (is_placeholder) AS placeholders,
       count(*) FILTER (NOT is_placeholder) AS filled,
       (max(length(core)) FILTER (NOT is_placeholder))::INT AS max_length
FROM judged GROUP BY ALL
