-- uses: table_names, snapshot_files, flattened_cells
WITH exported AS (
    SELECT table_name || if(entity = 'works', '_' || shard, '') || '.csv.gz' AS file_name,
           table_name, count(*) FILTER (ordinal = 1) AS n_rows,
           bool_or(typed IS NULL AND (is_required OR cell IS NOT NULL)) AS is_bad
    FROM table_names LEFT JOIN snapshot_files USING (entity)
    LEFT JOIN flattened_cells USING (table_name, file_path)
    WHERE entity != 'works' OR shard IS NOT NULL GROUP BY ALL
)
SELECT file_name, table_name, if(is_bad, 'rejected', 'loaded') AS status,
       if(is_bad, 0, n_rows) AS n_loaded, if(is_bad, n_rows, 0) AS n_rejected
FROM exported
