-- uses: flattened_cells
SELECT table_name, column_name, if(cell IS NULL, 'missing', 'bad_value') AS problem,
       count(*) AS n_rows, count(DISTINCT file_path) AS n_files, min(file_path) AS first_file
FROM flattened_cells WHERE typed IS NULL AND (is_required OR cell IS NOT NULL) GROUP BY ALL
