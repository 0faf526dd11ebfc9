-- uses: snapshot_lines
SELECT entity, file_path, line_no, kind AS reason, line FROM snapshot_lines WHERE kind LIKE 'not%'
