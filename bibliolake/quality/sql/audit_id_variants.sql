-- uses: snapshot_records
SELECT *, count(*) OVER (PARTITION BY entity, plain_id) AS n_spellings
FROM (SELECT entity, lower(trim(id, ' ')) AS plain_id, id AS entity_id, count(*) AS n_records
      FROM snapshot_records WHERE id IS NOT NULL GROUP BY ALL)
QUALIFY n_spellings > 1
