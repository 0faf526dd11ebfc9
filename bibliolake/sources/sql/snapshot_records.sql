-- Every record, and whether it is its id's first one, its current one, and kept by flattening.
-- uses: snapshot_lines
WITH parsed AS (
    SELECT entity, file_path, line_no, folder_date, TRY_CAST(line AS JSON) AS doc
    FROM snapshot_lines WHERE kind = 'record'
), keyed AS (
    SELECT *, as_text(doc->>'id') AS id, as_timestamp(doc->>'updated_date') AS updated FROM parsed
), ranked AS (
    SELECT *,
        id IS NOT NULL AND row_number() OVER (
            PARTITION BY entity, id ORDER BY file_path, line_no) = 1 AS is_first,
        id IS NOT NULL AND row_number() OVER (
            PARTITION BY entity, id
            ORDER BY updated DESC NULLS LAST, file_path DESC, line_no DESC) = 1 AS is_current
    FROM keyed
)
SELECT *, entity = 'works' OR is_first OR entity = 'authors' AND id IS NOT NULL AS is_kept
FROM ranked
