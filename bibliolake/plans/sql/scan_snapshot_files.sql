-- uses: snapshot_files, snapshot_lines
SELECT file_path, entity, shard, count(*) AS n_lines, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'record') AS n_records,
       count(*) FILTER (kind LIKE 'not%') AS n_malformed
FROM snapshot_files JOIN snapshot_lines USING (entity, file_path) GROUP BY ALL
