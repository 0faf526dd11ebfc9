-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS ror, cells[3] AS display_name, cells[4] AS country_code,
       cells[5] AS type, cells[6] AS homepage_url, cells[7] AS image_url,
       cells[8] AS image_thumbnail_url, cells[9] AS display_name_acroynyms,
       cells[10] AS display_name_alternatives, as_int(cells[11]) AS works_count,
       as_int(cells[12]) AS cited_by_count, cells[13] AS works_api_url,
       as_timestamp(cells[14]) AS updated_date
FROM flattened_rows WHERE table_name = 'institutions'
