-- uses: flattened_rows
SELECT table_name, cells[1] AS work_id, cells[2] AS source_id, cells[3] AS landing_page_url,
       cells[4] AS pdf_url, as_boolean(cells[5]) AS is_oa, cells[6] AS version, cells[7] AS license
FROM flattened_rows WHERE table_name LIKE '%locations'
