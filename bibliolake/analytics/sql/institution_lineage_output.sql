-- uses: snapshot_records, institution_association_rows, work_institutions
WITH RECURSIVE units AS (
    SELECT id AS head, id AS unit FROM snapshot_records WHERE entity = 'institutions' AND is_first
    UNION
    SELECT head, institution_id
    FROM units JOIN institution_association_rows ON associated_institution_id = unit
    WHERE relationship = 'parent'
)
SELECT head AS institution_id, count(DISTINCT unit) AS n_units,
       count(work_id) FILTER (unit = head) AS n_own_works,
       count(DISTINCT work_id) AS n_lineage_works
FROM units LEFT JOIN work_institutions w ON w.institution_id = unit GROUP BY head
