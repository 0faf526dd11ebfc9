-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS wikidata, cells[3] AS display_name, as_int(cells[4]) AS level,
       cells[5] AS description, as_int(cells[6]) AS works_count,
       as_int(cells[7]) AS cited_by_count, cells[8] AS image_url, cells[9] AS image_thumbnail_url,
       cells[10] AS works_api_url, as_timestamp(cells[11]) AS updated_date
FROM flattened_rows WHERE table_name = 'concepts'
