-- uses: flattened_rows
SELECT cells[1] AS id, cells[2] AS issn_l, cells[3] AS issn, cells[4] AS display_name,
       cells[5] AS publisher, as_int(cells[6]) AS works_count, as_int(cells[7]) AS cited_by_count,
       as_boolean(cells[8]) AS is_oa, as_boolean(cells[9]) AS is_in_doaj, cells[10] AS homepage_url,
       cells[11] AS works_api_url, as_timestamp(cells[12]) AS updated_date
FROM flattened_rows WHERE table_name = 'sources'
