-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS display_name, cells[3] AS alternate_titles,
       cells[4] AS country_codes, as_int(cells[5]) AS hierarchy_level, cells[6] AS parent_publisher,
       as_int(cells[7]) AS works_count, as_int(cells[8]) AS cited_by_count,
       cells[9] AS sources_api_url, as_timestamp(cells[10]) AS updated_date
FROM flattened_rows WHERE table_name = 'publishers'
