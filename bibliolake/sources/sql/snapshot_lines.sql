-- Every line of the six entities, and what kind of line it is.
WITH all_lines AS (
    SELECT 'works' AS entity, * FROM work_lines
    UNION ALL BY NAME SELECT 'authors' AS entity, * FROM author_lines
    UNION ALL BY NAME SELECT 'concepts' AS entity, * FROM concept_lines
    UNION ALL BY NAME SELECT 'institutions' AS entity, * FROM institution_lines
    UNION ALL BY NAME SELECT 'publishers' AS entity, * FROM publisher_lines
    UNION ALL BY NAME SELECT 'sources' AS entity, * FROM source_lines
)
SELECT *, CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
               WHEN NOT json_valid(line) THEN 'not_json'
               WHEN regexp_matches(line, '^\s*\{') THEN 'record'
               ELSE 'not_object' END AS kind
FROM all_lines
