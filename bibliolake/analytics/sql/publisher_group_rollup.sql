-- uses: snapshot_records
WITH RECURSIVE publishers AS (
    SELECT id, as_int(doc->>'works_count') AS works_count,
           if(json_type(doc, '$.parent_publisher') = 'OBJECT', doc->>'$.parent_publisher.id',
              doc->>'parent_publisher') AS parent
    FROM snapshot_records WHERE entity = 'publishers' AND is_first
), chains AS (
    SELECT id AS member, works_count, id AS head, parent, [id] AS path FROM publishers
    UNION ALL
    SELECT member, c.works_count, up.id, up.parent, list_append(path, up.id)
    FROM chains c JOIN publishers up ON up.id = c.parent WHERE NOT list_contains(path, up.id)
)
SELECT publisher_id, root_id, depth, group_size, group_works
FROM (SELECT head AS publisher_id, count(*) AS group_size,
             coalesce(sum(works_count), 0)::BIGINT AS group_works FROM chains GROUP BY ALL)
LEFT JOIN (SELECT member AS publisher_id, head AS root_id, (len(path) - 1)::INTEGER AS depth
           FROM chains c ANTI JOIN publishers up ON up.id = c.parent) USING (publisher_id)
