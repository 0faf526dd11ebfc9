-- uses: both_loaded_rows, declared_keys
SELECT table_name, entity_id, row_text, reason, n_before, (reason = 'copy')::BIGINT AS n_after
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM both_loaded_rows root WHERE root.entity_id = own.entity_id
                         AND root.table_name = split_part(own.table_name, '_', 1)) THEN 'orphan'
        WHEN key_length IS NOT NULL AND row_number() OVER (
            PARTITION BY table_name, typed_cells[:key_length]
            ORDER BY updated DESC NULLS LAST, typed_cells DESC) > 1 THEN 'conflict'
        WHEN n_before > 1 THEN 'copy' END AS reason
    FROM (SELECT table_name, entity_id, typed_cells, updated, row_text, count(*) AS n_before
          FROM both_loaded_rows GROUP BY ALL) own
    LEFT JOIN declared_keys USING (table_name))
WHERE reason IS NOT NULL
