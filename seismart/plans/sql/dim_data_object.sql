SELECT filename AS id_objeto_dados, first(title ORDER BY record_id DESC) AS title,
    first(file_format ORDER BY record_id DESC) AS file_format, first(channel ORDER BY record_id DESC) AS channel,
    count(DISTINCT record_id) AS record_count
FROM recordings WHERE filename IS NOT NULL GROUP BY filename
