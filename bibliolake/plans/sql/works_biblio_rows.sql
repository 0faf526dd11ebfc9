-- uses: flattened_rows
SELECT cells[1] AS work_id, cells[2] AS volume, cells[3] AS issue, cells[4] AS first_page,
       cells[5] AS last_page
FROM flattened_rows WHERE table_name = 'works_biblio'
