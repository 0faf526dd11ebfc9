-- The non-null elements of the lists in kept records, and their objects that have any key.
-- uses: snapshot_records
WITH members AS (
    SELECT entity, file_path, line_no, folder_date, id, is_current, key, doc->key AS member
    FROM snapshot_records, unnest([
        'primary_location', 'locations', 'best_oa_location', 'authorships', 'biblio', 'concepts',
        'ids', 'mesh', 'open_access', 'referenced_works', 'related_works', 'counts_by_year',
        'ancestors', 'related_concepts', 'geo', 'associated_institutions', 'associated_insitutions'
    ]) AS keys(key)
    WHERE is_kept
      AND NOT (key = 'associated_insitutions' AND json_exists(doc, '$.associated_institutions'))
)
SELECT * EXCLUDE (member), unnest(elements(member)) AS item,
       generate_subscripts(elements(member), 1) AS place
FROM members
UNION ALL
SELECT * EXCLUDE (member), member, 1 FROM members WHERE len(json_keys(member)) > 0
