-- uses: current_works
WITH placed AS (
    SELECT work_id, key AS word, unnest(entry.value->>'$[*]') AS place
    FROM (SELECT work_id, doc->'abstract_inverted_index' AS inverted FROM current_works),
         json_each(inverted) entry
)
SELECT work_id, string_agg(word, ' ' ORDER BY as_int(place), word) AS abstract,
       count(*)::INTEGER AS n_words
FROM placed WHERE as_int(place) IS NOT NULL GROUP BY work_id
