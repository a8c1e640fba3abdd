-- uses: clean_harvests, status_history
SELECT DISTINCT record_id, filename, data_coleta, valid_from AS deleted_on, valid_to AS restored_on
FROM recordings JOIN clean_harvests USING (harvest_id) JOIN status_history USING (filename)
WHERE status = 'apagado' AND data_coleta >= valid_from AND (valid_to IS NULL OR data_coleta < valid_to)
