-- uses: status_merge
SELECT filename, count(DISTINCT record_id) AS record_count, max(record_id) AS last_record_id, update_date AS status_date
FROM recordings JOIN status_merge USING (filename) WHERE status = 'ativo' GROUP BY ALL
