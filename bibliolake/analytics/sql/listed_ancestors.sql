-- uses: snapshot_records
SELECT DISTINCT *
FROM (SELECT id AS concept_id, unnest(doc->>'$.ancestors[*].id') AS ancestor_id
      FROM snapshot_records WHERE entity = 'concepts' AND is_first)
WHERE ancestor_id != ''
