-- Each work's best-scoring concept of level 0.
-- uses: current_works, snapshot_records
SELECT work_id, first(id ORDER BY score DESC, id) AS field_id
FROM (SELECT work_id, tag->>'id' AS id, as_double(tag->>'score') AS score
      FROM (SELECT work_id, unnest(elements(doc->'concepts')) AS tag FROM current_works))
JOIN snapshot_records USING (id)
WHERE entity = 'concepts' AND is_first AND as_int(doc->>'level') = 0 AND score IS NOT NULL
GROUP BY ALL
