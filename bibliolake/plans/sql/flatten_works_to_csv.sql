-- uses: table_names, snapshot_files, flattened_cells
SELECT table_name, shard, file_path, count(*) FILTER (ordinal = 1) AS n_rows,
       count(*) FILTER (is_in_csv AND cell IS NULL) AS n_empty,
       coalesce(sum(length(cell)) FILTER (kind = ''), 0)::BIGINT AS text_chars
FROM table_names JOIN snapshot_files USING (entity)
LEFT JOIN flattened_cells USING (table_name, file_path)
WHERE entity = 'works' GROUP BY ALL
