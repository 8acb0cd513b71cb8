-- For every hospital, the smallest id that it can reach through shared phones and addresses.
WITH RECURSIVE contacts AS (
    SELECT facility_id, [regexp_replace(phone, '[^0-9]', '', 'g')] AS contact
    FROM hospitals WHERE length(contact[1]) = 10
    UNION ALL
    SELECT facility_id, [lower(trim(address, ' ')), lower(trim(zip_code, ' '))] AS contact
    FROM hospitals WHERE contact[1] <> '' AND contact[2] <> ''
), reach AS (
    SELECT facility_id, facility_id AS reached FROM hospitals
    UNION
    SELECT reach.facility_id, there.facility_id
    FROM reach JOIN contacts here ON here.facility_id = reached JOIN contacts there USING (contact)
)
SELECT facility_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY facility_id
