-- The non-empty text and integer cells of the tables that mapping rules can name.
WITH wide AS (
    SELECT 'weather_sites' AS table_name, COLUMNS(*)::VARCHAR FROM weather_sites
    UNION ALL BY NAME SELECT 'station_registry' AS table_name, COLUMNS(*)::VARCHAR FROM station_registry
    UNION ALL BY NAME SELECT 'recordings' AS table_name, COLUMNS(* EXCLUDE (sampling_rate, delta, calib))::VARCHAR
    FROM recordings
    UNION ALL BY NAME SELECT 'harvests' AS table_name, COLUMNS(* EXCLUDE (collected_at))::VARCHAR FROM harvests
    UNION ALL BY NAME SELECT 'licences' AS table_name, COLUMNS(*)::VARCHAR FROM licences
)
SELECT * FROM (SELECT DISTINCT md5(to_json(wide)::VARCHAR) AS row_hash, * FROM wide)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_hash, table_name))))
WHERE cell <> ''
