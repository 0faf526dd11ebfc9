-- uses: flattened_cells
WITH by_name AS (
    SELECT table_name, map(list(column_name), list(typed)) AS c,
           any_value(cell) FILTER (ordinal = 1) AS entity_id
    FROM flattened_cells WHERE table_name LIKE '%ids' AND table_name != 'works_ids'
    GROUP BY table_name, file_path, line_no
)
SELECT table_name, entity_id, c['canonical'] AS canonical, c['orcid'] AS orcid,
       c['scopus'] AS scopus, c['twitter'] AS twitter, c['wikipedia'] AS wikipedia,
       c['wikidata'] AS wikidata, c['umls_aui'] AS umls_aui, c['umls_cui'] AS umls_cui,
       c['ror'] AS ror, c['grid'] AS grid, c['issn_l'] AS issn_l, c['issn'] AS issn,
       c['fatcat'] AS fatcat, c['mag']::BIGINT AS mag
FROM by_name
