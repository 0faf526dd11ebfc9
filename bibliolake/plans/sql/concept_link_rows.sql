-- uses: flattened_rows
SELECT table_name, cells[1] AS concept_id, cells[2] AS target_id, as_float(cells[3]) AS score
FROM flattened_rows WHERE table_name IN ('concepts_ancestors', 'concepts_related_concepts')
