-- uses: flattened_rows
SELECT cells[1] AS work_id, as_boolean(cells[2]) AS is_oa, cells[3] AS oa_status,
       cells[4] AS oa_url, as_boolean(cells[5]) AS any_repository_has_fulltext
FROM flattened_rows WHERE table_name = 'works_open_access'
