-- uses: work_institutions, snapshot_records
SELECT DISTINCT work_id, doc->>'country_code' AS country
FROM work_institutions JOIN snapshot_records ON id = institution_id
WHERE entity = 'institutions' AND is_first AND country != ''
