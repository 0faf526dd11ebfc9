-- The sixteen tables that declare a key, and how many of their leading columns it has.
SELECT unnest(['works', 'works_biblio', 'works_ids', 'works_open_access', 'authors', 'authors_ids',
    'concepts', 'concepts_ids', 'institutions', 'institutions_geo', 'institutions_ids', 'sources'
    ]) AS table_name, 1 AS key_length
UNION ALL
SELECT unnest(['authors', 'concepts', 'institutions', 'sources']) || '_counts_by_year', 2
