-- uses: wide_facts
SELECT estado, (row_number() OVER (PARTITION BY estado ORDER BY size_sum DESC, estacao, rede))::INT AS station_rank,
    estacao, rede, fact_count, size_sum, size_sum / nullif(sum(size_sum) OVER (PARTITION BY estado), 0) AS state_share
FROM (SELECT estado, estacao, rede, count(*) AS fact_count, sum(coalesce(npts * 32, 0))::BIGINT AS size_sum
    FROM wide_facts GROUP BY ALL)
QUALIFY station_rank <= 3
