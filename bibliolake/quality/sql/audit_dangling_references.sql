-- uses: flattened_cells, snapshot_records
WITH links(table_name, column_name, target) AS (VALUES
    ('works_referenced_works', 'referenced_work_id', 'works'),
    ('works_related_works', 'related_work_id', 'works'),
    ('works_authorships', 'author_id', 'authors'),
    ('works_authorships', 'institution_id', 'institutions'),
    ('authors', 'last_known_institution', 'institutions'),
    ('institutions_associated_institutions', 'associated_institution_id', 'institutions'),
    ('works_concepts', 'concept_id', 'concepts'),
    ('concepts_ancestors', 'ancestor_id', 'concepts'),
    ('works_locations', 'source_id', 'sources')
)
SELECT table_name, column_name, count(cell) AS n_links,
       count(cell) FILTER (id IS NULL) AS n_dangling,
       count(DISTINCT cell) FILTER (id IS NULL) AS n_missing_ids
FROM links LEFT JOIN flattened_cells USING (table_name, column_name)
LEFT JOIN (SELECT entity, id FROM snapshot_records WHERE is_first) ON entity = target AND id = cell
GROUP BY ALL
