-- Every logged request once, with stripped parameters, its status and its paging.
WITH stripped AS (
    SELECT DISTINCT request_id, route,
           regexp_replace(COLUMNS(['facility_id', 'measure_id', 'state', 'emergency', 'rating',
                                   'page_limit', 'page_offset']),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM api_requests
), checked AS (
    SELECT *,
           coalesce(regexp_full_match(facility_id, '[A-Z0-9]{6,10}'), false) AS facility_ok,
           facility_id IN (SELECT facility_id FROM hospitals) AS facility_stored,
           coalesce(regexp_full_match(measure_id, '[A-Za-z0-9_]{1,50}'), false) AS measure_ok,
           coalesce(upper(state) IN string_split(
               'AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS '
               || 'MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY', ' '),
               false) AS state_ok,
           if(regexp_full_match(page_limit, '[+-]?[0-9]+'), page_limit::DOUBLE, NULL) AS asked_limit,
           if(regexp_full_match(page_offset, '[+-]?[0-9]+'), page_offset::DOUBLE, NULL) AS asked_offset
    FROM stripped
), routes(route, default_limit, max_limit, max_offset) AS (
    VALUES ('list', 20, 500, 1000000), ('detail', NULL, NULL, NULL), ('history', 10, 200, NULL),
           ('summary', NULL, NULL, NULL), ('top', 10, 100, NULL), ('export', 1000, 2000, 10000000)
)
SELECT checked.*,
       CASE WHEN route = 'list' AND NOT regexp_full_match(rating, '[+-]?[0-9]+')
              OR route IN ('detail', 'history') AND NOT facility_ok
              OR route = 'history' AND measure_id <> '' AND NOT measure_ok
              OR route = 'top' AND NOT measure_ok
              OR route IN ('top', 'export') AND state <> '' AND NOT state_ok THEN 400
            WHEN route IN ('detail', 'history') AND NOT facility_stored
              OR routes.route IS NULL THEN 404
            ELSE 200 END AS status,
       if(status = 200 AND max_limit IS NOT NULL,
          least(greatest(coalesce(asked_limit, default_limit), 1), max_limit), NULL)::INT AS row_limit,
       if(status = 200 AND max_offset IS NOT NULL,
          least(greatest(coalesce(asked_offset, 0), 0), max_offset), NULL)::INT AS row_offset
FROM checked LEFT JOIN routes USING (route)
