-- The parser, bucket and object of each upload notification.
SELECT
    message_id,
    CASE content_type WHEN 'text/csv' THEN 'csv' WHEN 'application/zip' THEN 'zip' ELSE 'dropped' END
        AS route,
    CASE WHEN contains(file_id, '/') THEN left(file_id, strpos(file_id, '/') - 1) END AS bucket_name,
    CASE WHEN contains(file_id, '/') THEN substr(file_id, strpos(file_id, '/') + 1) END AS blob_name,
    count(*) AS n_deliveries
FROM file_notifications
GROUP BY ALL
