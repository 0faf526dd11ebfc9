-- uses: flattened_rows
SELECT cells[1] AS work_id, cells[2] AS canonical, cells[3] AS doi, as_bigint(cells[4]) AS mag,
       cells[5] AS pmid, cells[6] AS pmcid
FROM flattened_rows WHERE table_name = 'works_ids'
