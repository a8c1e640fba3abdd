-- uses: facts, clean_harvests
SELECT year(start_date)::INT AS ano, month(start_date)::INT AS mes,
    count(*) FILTER (data_coleta IS NULL OR data_coleta < DATE '2025-01-01') AS facts_before, count(*) AS facts_after,
    sum(npts * 32)::BIGINT AS size_after, facts_after > facts_before AS rewritten
FROM facts LEFT JOIN clean_harvests USING (harvest_id) GROUP BY ano, mes
