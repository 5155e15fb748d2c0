-- Each announced or stored file with its status and the original that it copies.
WITH objects AS (
    SELECT
        file_id,
        content_type,
        octet_length(content) AS n_bytes,
        first(file_id) OVER (PARTITION BY content ORDER BY created_at, file_id) AS original
    FROM bucket_objects
)
SELECT
    coalesce(o.file_id, n.file_id) AS file_id,
    CASE
        WHEN o.n_bytes IS NULL THEN 'missing_object'
        WHEN count(n.message_id) = 0 THEN 'unannounced'
        WHEN bool_or(n.content_type IS DISTINCT FROM o.content_type) THEN 'type_mismatch'
        ELSE 'ok'
    END AS status,
    count(DISTINCT n.message_id) AS n_messages,
    o.n_bytes,
    any_value(CASE WHEN o.n_bytes > 0 THEN nullif(o.original, o.file_id) END) AS copy_of
FROM objects o FULL JOIN file_notifications n ON o.file_id = n.file_id
WHERE coalesce(o.file_id, n.file_id) IS NOT NULL
GROUP BY 1, o.n_bytes
