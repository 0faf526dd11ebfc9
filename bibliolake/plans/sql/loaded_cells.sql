-- The cells of the CSV files that load.
-- uses: csv_cells, load_csv_folder
FROM csv_cells WHERE file_name IN (SELECT file_name FROM load_csv_folder WHERE status = 'loaded')
