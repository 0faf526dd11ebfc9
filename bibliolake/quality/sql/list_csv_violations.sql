-- uses: csv_cells
SELECT DISTINCT file_name, record_no, if(is_whole, column_name, NULL) AS column_name, table_name,
       problem, if(is_whole, cell, NULL) AS field_text
FROM csv_cells WHERE problem IS NOT NULL
