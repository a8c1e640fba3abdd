-- uses: clean_recordings, facts
SELECT DISTINCT record_id, filename, network, station,
    CASE WHEN start_ts IS NULL THEN 'no_start'
        WHEN station IS NULL OR network IS NULL THEN 'no_code'
        WHEN NOT EXISTS (FROM station_registry WHERE estacao = station) THEN 'unknown_station'
        WHEN NOT EXISTS (FROM station_registry WHERE estacao = station AND sigla_da_rede = network) THEN 'wrong_network'
        ELSE 'no_valid_period' END AS reason
FROM clean_recordings WHERE record_id NOT IN (SELECT record_id FROM facts)
