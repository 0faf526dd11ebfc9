-- The distinct ids other than its own that each work refers to, known or not.
-- uses: current_works
SELECT DISTINCT *
FROM (SELECT work_id AS citing_id, unnest(doc->>'$.referenced_works[*]') AS cited_id
      FROM current_works)
WHERE cited_id NOT IN ('', citing_id)
