-- uses: labelled_facts
SELECT network, count(*) FILTER (status = 'ativo') AS facts_kept, count(*) FILTER (status = 'apagado') AS facts_purged,
    count(DISTINCT filename) FILTER (status = 'apagado') AS files_purged,
    coalesce(sum(npts * 32) FILTER (status = 'apagado'), 0)::BIGINT AS size_freed
FROM labelled_facts GROUP BY network
