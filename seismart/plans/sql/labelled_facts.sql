-- uses: facts, clean_harvests, status_merge
SELECT facts.*, clean_harvests.* EXCLUDE (harvest_id), coalesce(status_merge.status, 'ativo') AS status
FROM facts LEFT JOIN clean_harvests USING (harvest_id) LEFT JOIN status_merge USING (filename)
