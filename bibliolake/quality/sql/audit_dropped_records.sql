-- uses: snapshot_records
SELECT entity, d.file_path, d.line_no, if(id IS NULL, 'blank_id', 'repeated_id') AS reason,
       id AS entity_id, k.file_path AS kept_file_path, k.line_no AS kept_line_no,
       if(id IS NULL, NULL, coalesce(d.updated > k.updated, false)) AS is_newer
FROM snapshot_records d LEFT JOIN (FROM snapshot_records WHERE is_first) k USING (entity, id)
WHERE NOT d.is_kept
