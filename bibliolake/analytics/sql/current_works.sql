-- One row per work, from its current record.
-- uses: snapshot_records
SELECT id AS work_id, doc, updated, folder_date, as_text(doc->>'title') AS title,
       as_int(doc->>'publication_year') AS publication_year,
       as_int(doc->>'cited_by_count') AS cited_by_count,
       as_text(doc->>'$.primary_location.source.id') AS source_id,
       as_boolean(doc->>'$.open_access.is_oa') AS is_oa,
       as_text(doc->>'$.open_access.oa_status') AS oa_status
FROM snapshot_records WHERE entity = 'works' AND is_current
