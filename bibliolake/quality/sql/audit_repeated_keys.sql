-- uses: flattened_rows
WITH keys AS (
    SELECT table_name, cells[1] AS entity_id, NULL::INTEGER AS year FROM flattened_rows
    WHERE table_name IN ('works', 'works_biblio', 'works_ids', 'works_open_access', 'authors',
        'authors_ids', 'concepts', 'concepts_ids', 'institutions', 'institutions_geo',
        'institutions_ids', 'sources')
    UNION ALL
    SELECT table_name, cells[1], as_int(cells[2]) AS year FROM flattened_rows
    WHERE table_name LIKE '%by_year' AND table_name NOT LIKE 'publishers%' AND year IS NOT NULL
)
SELECT *, count(*) AS n_rows FROM keys WHERE entity_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
