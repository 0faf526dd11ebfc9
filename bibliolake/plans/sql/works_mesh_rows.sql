-- uses: flattened_rows
SELECT cells[1] AS work_id, cells[2] AS descriptor_ui, cells[3] AS descriptor_name,
       cells[4] AS qualifier_ui, cells[5] AS qualifier_name, as_boolean(cells[6]) AS is_major_topic
FROM flattened_rows WHERE table_name = 'works_mesh'
