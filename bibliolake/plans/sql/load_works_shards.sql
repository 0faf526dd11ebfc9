-- uses: loaded_cells
SELECT c[1] AS id, c[2] AS doi, c[3] AS title, c[4] AS display_name,
       as_int(c[5]) AS publication_year, c[6] AS publication_date, c[7] AS type,
       as_int(c[8]) AS cited_by_count, as_boolean(c[9]) AS is_retracted,
       as_boolean(c[10]) AS is_paratext, c[11] AS cited_by_api_url, c[12] AS abstract_inverted_index
FROM (SELECT list(cell ORDER BY ordinal) AS c FROM loaded_cells WHERE table_name = 'works'
      GROUP BY file_name, record_no)
