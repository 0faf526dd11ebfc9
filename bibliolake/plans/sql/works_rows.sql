-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS doi, cells[3] AS title, cells[4] AS display_name,
       as_int(cells[5]) AS publication_year, cells[6] AS publication_date, cells[7] AS type,
       as_int(cells[8]) AS cited_by_count, as_boolean(cells[9]) AS is_retracted,
       as_boolean(cells[10]) AS is_paratext, cells[11] AS cited_by_api_url,
       NULL::VARCHAR AS abstract_inverted_index
FROM flattened_rows WHERE table_name = 'works'
