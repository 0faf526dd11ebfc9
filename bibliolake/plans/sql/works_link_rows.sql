-- uses: flattened_rows
SELECT table_name, cells[1] AS work_id, cells[2] AS target_id
FROM flattened_rows WHERE table_name IN ('works_referenced_works', 'works_related_works')
