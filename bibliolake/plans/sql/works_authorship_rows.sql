-- uses: flattened_rows
SELECT cells[1] AS work_id, cells[2] AS author_position, cells[3] AS author_id,
       cells[4] AS institution_id, cells[5] AS raw_affiliation_string
FROM flattened_rows WHERE table_name = 'works_authorships'
