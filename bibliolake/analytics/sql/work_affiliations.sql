-- The distinct authors of each work, once with each of their institutions and once with null.
-- uses: current_works
WITH authorships AS (SELECT work_id, unnest(elements(doc->'authorships')) AS a FROM current_works)
SELECT DISTINCT work_id, author_id, as_text(institution) AS institution_id
FROM (SELECT work_id, a->>'$.author.id' AS author_id,
             unnest(list_append(a->>'$.institutions[*].id', NULL)) AS institution FROM authorships)
WHERE author_id != ''
