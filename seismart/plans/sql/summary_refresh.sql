-- uses: facts, clean_recordings, clean_harvests, recordings_upsert
WITH once AS (
    SELECT DISTINCT record_id, registry_id, network, year(start_date)::INT AS ano, month(start_date)::INT AS mes,
        npts, delta, sampling_rate, calib
    FROM facts
), newest_before AS (
    SELECT max(record_id) AS record_id FROM clean_recordings LEFT JOIN clean_harvests USING (harvest_id)
    WHERE filename IS NOT NULL AND start_ts IS NOT NULL AND (data_coleta IS NULL OR data_coleta < DATE '2025-01-01')
    GROUP BY filename, start_ts
), earlier AS (
    SELECT network, ano, mes, count(*) AS facts FROM once SEMI JOIN newest_before USING (record_id) GROUP BY ALL
), later AS (
    SELECT network, ano, mes, $measures() AS measures FROM once SEMI JOIN recordings_upsert USING (record_id)
    GROUP BY ALL
)
SELECT network, ano, mes, coalesce(earlier.facts, 0) AS previous_count, measures.* FROM later
LEFT JOIN earlier USING (network, ano, mes)
