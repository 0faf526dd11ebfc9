-- uses: flattened_rows
SELECT table_name, cells[1] AS entity_id, as_int(cells[2]) AS year, as_int(cells[3]) AS works_count,
       as_int(cells[4]) AS cited_by_count, as_int(cells[5]) AS oa_works_count
FROM flattened_rows WHERE table_name LIKE '%counts_by_year'
