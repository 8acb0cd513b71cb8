-- Every saved response once, with its records, its declared total and whether it is good.
WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS page FROM source_pages
)
SELECT *,
       coalesce(json_extract(page, '$.results[*]'), []) AS results,
       coalesce(try_cast(page ->> 'count' AS BIGINT), 0) AS declared_count,
       coalesce(attempt <= 3 AND http_status = 200 AND json_type(page) = 'OBJECT'
                AND coalesce(json_type(page, '$.results'), 'NULL') IN ('NULL', 'ARRAY')
                AND coalesce(json_type(page, '$.count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                AND list_has_all(['OBJECT'], json_type(page, '$.results[*]')), false) AS good
FROM parsed
