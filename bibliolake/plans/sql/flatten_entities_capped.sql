-- uses: table_names, snapshot_files, flattened_rows
SELECT table_name, count(DISTINCT file_path) AS n_files, count(cells) AS n_rows,
       count(DISTINCT cells[1]) AS n_parents
FROM table_names LEFT JOIN (FROM snapshot_files WHERE shard < 2) USING (entity)
LEFT JOIN flattened_rows USING (table_name, file_path)
WHERE entity != 'works' GROUP BY ALL
