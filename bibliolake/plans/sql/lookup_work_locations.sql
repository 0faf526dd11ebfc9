-- uses: works_location_rows
SELECT request_id, found.*
FROM (SELECT DISTINCT * FROM lookup_keys) JOIN works_location_rows found ON work_id = entity_id
