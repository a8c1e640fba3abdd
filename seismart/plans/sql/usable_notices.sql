SELECT DISTINCT * FROM (
    SELECT update_id, filename, lower(trim(u.status, ' ')) AS status, $iso_date(u.update_date) AS update_date
    FROM status_updates AS u
)
WHERE filename IS NOT NULL AND status IN ('ativo', 'apagado') AND update_date IS NOT NULL
