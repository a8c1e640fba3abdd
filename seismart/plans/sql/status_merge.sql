-- uses: usable_notices
SELECT filename, coalesce(first(n.status ORDER BY n.update_date DESC, update_id DESC), 'ativo') AS status,
    max(n.update_date) AS update_date, count(update_id) AS update_count
FROM (SELECT DISTINCT filename FROM recordings WHERE filename IS NOT NULL)
LEFT JOIN usable_notices AS n USING (filename)
GROUP BY filename
