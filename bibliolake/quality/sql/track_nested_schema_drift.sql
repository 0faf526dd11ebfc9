-- uses: snapshot_records
WITH RECURSIVE nodes(entity, folder_date, record, json_path, node) AS (
    SELECT entity, folder_date, row_number() OVER (), '$', doc FROM snapshot_records
    UNION ALL
    SELECT entity, folder_date, record, json_path || CASE
        WHEN json_type(node) = 'ARRAY' THEN '[]'
        WHEN entity = 'works' AND json_path = '$.abstract_inverted_index' THEN '.*'
        ELSE '.' || child.key END, child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('ARRAY', 'OBJECT')
), counts AS (
    SELECT entity, folder_date, json_path, CASE json_type(node)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'decimal' ELSE 'null' END AS json_type,
        count(*) AS n_values, count(DISTINCT record) AS n_records
    FROM nodes GROUP BY ALL
)
SELECT *, CASE folder_date
    WHEN min(folder_date) OVER (PARTITION BY entity) THEN 'initial'
    WHEN min(folder_date) OVER (PARTITION BY entity, json_path) THEN 'new_path'
    WHEN min(folder_date) OVER (PARTITION BY entity, json_path, json_type) THEN 'new_type'
    ELSE 'known' END AS change
FROM counts QUALIFY json_path != '$'
