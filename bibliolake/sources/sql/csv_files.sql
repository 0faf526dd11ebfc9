-- The gzip files of the CSV export, and the table that each is named for.
-- uses: table_names
SELECT file_name, table_name, n_fields, header_no, n_records
FROM (SELECT file_name, min(record_no) AS header_no, count(*) - 1 AS n_records
      FROM csv_records WHERE file_name LIKE '%.gz' GROUP BY ALL)
LEFT JOIN table_names ON table_name = regexp_replace(replace(file_name, '.csv.gz', ''), '_\d*$', '')
