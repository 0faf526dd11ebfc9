-- The data files of each entity, numbered in path order.
-- uses: snapshot_lines
SELECT entity, file_path,
       (row_number() OVER (PARTITION BY entity ORDER BY file_path) - 1)::INTEGER AS shard
FROM (SELECT DISTINCT entity, file_path FROM snapshot_lines)
