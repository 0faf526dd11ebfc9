-- uses: csv_cells, load_csv_folder
WITH records AS (
    SELECT file_name, table_name, count(problem) AS n_faults,
        count(*) FILTER (problem = 'bad_value' AND CASE kind
            WHEN 'i' THEN as_int(whole) WHEN 'l' THEN as_bigint(whole) END IS NOT NULL) AS n_mendable,
        count(*) - count(cell) AS n_nulls, sum(length(cell)) FILTER (kind = '') AS text_chars
    FROM (SELECT *, regexp_replace(cell, '(\d)\.0+ *$', '\1') AS whole FROM csv_cells)
    GROUP BY file_name, table_name, record_no
), totals AS (
    SELECT table_name, count(*) AS n_rows, sum(n_nulls) AS n_nulls, sum(text_chars) AS text_chars
    FROM records WHERE n_faults = n_mendable GROUP BY ALL
), files AS (
    SELECT file_name, table_name, count(*) FILTER (n_faults = 0) AS n_intact,
        count(*) FILTER (n_faults > 0 AND n_faults = n_mendable) AS n_mended,
        count(*) FILTER (n_faults > n_mendable) AS n_quarantined
    FROM records JOIN load_csv_folder USING (file_name, table_name)
    WHERE status = 'rejected' GROUP BY ALL
)
SELECT files.*, coalesce(n_rows, 0) AS n_rows, coalesce(n_nulls, 0)::BIGINT AS n_nulls,
       coalesce(text_chars, 0)::BIGINT AS text_chars
FROM files LEFT JOIN totals USING (table_name)
