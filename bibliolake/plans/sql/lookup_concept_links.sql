-- uses: concept_link_rows
WITH links AS (
    SELECT concept_id, if(table_name = 'concepts_ancestors', 'ancestor', 'related_out') AS kind,
           target_id AS other_id, score
    FROM concept_link_rows
    UNION ALL
    SELECT target_id, 'related_in', concept_id, score
    FROM concept_link_rows WHERE table_name = 'concepts_related_concepts'
)
SELECT request_id, links.*
FROM (SELECT DISTINCT * FROM lookup_keys) JOIN links ON concept_id = entity_id
