-- uses: facts, clean_harvests
SELECT network, date_trunc('month', data_coleta)::DATE AS collection_month, count(*) AS fact_count,
    avg(data_coleta - end_date) AS lag_avg, max(data_coleta - end_date)::INT AS lag_max,
    count(*) FILTER (data_coleta - end_date > 7) AS late_count
FROM facts JOIN clean_harvests USING (harvest_id) WHERE end_date IS NOT NULL GROUP BY ALL
