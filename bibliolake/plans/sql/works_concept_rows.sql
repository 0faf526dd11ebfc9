-- uses: flattened_rows
SELECT cells[1] AS work_id, cells[2] AS concept_id, as_float(cells[3]) AS score
FROM flattened_rows WHERE table_name = 'works_concepts'
