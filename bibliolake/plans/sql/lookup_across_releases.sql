-- Indexes change no answer, so the requests are joined to the whole tables.
-- uses: works_location_rows, concept_link_rows
WITH indexed AS (
    SELECT table_name, 'work_id' AS key_column, work_id AS entity_id FROM works_location_rows
    UNION ALL SELECT table_name, 'concept_id', concept_id FROM concept_link_rows
    UNION ALL SELECT table_name, 'related_concept_id', target_id FROM concept_link_rows
        WHERE table_name = 'concepts_related_concepts'
)
SELECT request_id, entity_id, table_name, key_column, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM lookup_keys) JOIN indexed USING (entity_id) GROUP BY ALL
