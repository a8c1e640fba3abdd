-- uses: facts
SELECT record_id, registry_id, filename, start_ts, data_inicio, data_fim, sensor FROM facts
