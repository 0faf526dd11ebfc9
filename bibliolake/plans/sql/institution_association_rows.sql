-- uses: flattened_rows
SELECT cells[1] AS institution_id, cells[2] AS associated_institution_id, cells[3] AS relationship
FROM flattened_rows WHERE table_name = 'institutions_associated_institutions'
