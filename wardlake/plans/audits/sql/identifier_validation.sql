-- Stored ids and states that the query service would refuse.
WITH stored_values(field, bad_value) AS (
    SELECT 'facility_id', facility_id FROM hospitals
    UNION ALL SELECT 'state', state FROM hospitals
    UNION ALL SELECT 'measure_id', measure_id FROM visit_metrics
), stripped AS (
    SELECT *, regexp_replace(bad_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS core FROM stored_values
)
SELECT field, bad_value, count(*) AS row_count
FROM stripped
WHERE NOT CASE field
    WHEN 'facility_id' THEN regexp_full_match(core, '[A-Z0-9]{6,10}')
    WHEN 'measure_id' THEN regexp_full_match(core, '[A-Za-z0-9_]{1,50}')
    ELSE upper(core) IN string_split(
        'AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS '
        || 'MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY', ' ')
END
GROUP BY ALL
