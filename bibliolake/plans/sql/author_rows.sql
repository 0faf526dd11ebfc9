-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS orcid, cells[3] AS display_name,
       cells[4] AS display_name_alternatives, as_int(cells[5]) AS works_count,
       as_int(cells[6]) AS cited_by_count, cells[7] AS last_known_institution,
       cells[8] AS works_api_url, as_timestamp(cells[9]) AS updated_date
FROM flattened_rows WHERE table_name = 'authors'
