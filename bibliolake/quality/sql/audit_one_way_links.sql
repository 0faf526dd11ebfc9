-- uses: institution_association_rows, institution_rows
SELECT DISTINCT link.*, missing_relationship
FROM institution_association_rows link
JOIN (VALUES ('parent', 'child'), ('child', 'parent'), ('related', 'related'))
    converse(relationship, missing_relationship) USING (relationship)
WHERE associated_institution_id IN (SELECT id FROM institution_rows)
  AND NOT EXISTS (FROM institution_association_rows back
                  WHERE back.institution_id = link.associated_institution_id
                    AND back.associated_institution_id = link.institution_id
                    AND back.relationship = missing_relationship)
