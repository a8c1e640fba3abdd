-- uses: clean_recordings, clean_harvests, facts
WITH batched AS (
    SELECT record_id, start_ts, start_date, coalesce(year(data_coleta), 99999) AS batch
    FROM clean_recordings LEFT JOIN clean_harvests USING (harvest_id)
), events AS (
    SELECT batch, 'row' AS kind FROM batched
    UNION ALL SELECT min(batch), 'fact' FROM batched JOIN facts USING (record_id) GROUP BY record_id, registry_id
    UNION ALL SELECT min(batch), 'date' FROM batched WHERE start_ts IS NOT NULL GROUP BY start_date
    UNION ALL SELECT min(batch), 'instant' FROM batched WHERE start_ts IS NOT NULL GROUP BY start_ts
)
SELECT nullif(batch, 99999)::INT AS batch_year, count(*) FILTER (kind = 'row') AS rows_read,
    count(*) FILTER (kind = 'fact') AS facts_added, count(*) FILTER (kind = 'date') AS dates_added,
    count(*) FILTER (kind = 'instant') AS instants_added, (sum(facts_added) OVER (ORDER BY batch))::BIGINT AS fact_total
FROM events GROUP BY batch
