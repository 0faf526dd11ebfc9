SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN last_id END AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id,
        strlen(payload) >= 1000 AND page_id < last_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
