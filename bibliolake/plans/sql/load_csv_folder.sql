-- uses: csv_files, csv_cells
SELECT file_name, table_name, CASE
    WHEN table_name IS NULL THEN 'unrouted'
    WHEN file_name IN (SELECT file_name FROM csv_cells WHERE problem IS NOT NULL) THEN 'rejected'
    ELSE 'loaded' END AS status,
    if(table_name IS NULL OR file_name IN (SELECT file_name FROM csv_cells WHERE problem != ''),
       0, n_records) AS n_loaded
FROM csv_files
