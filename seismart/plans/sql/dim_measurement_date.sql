-- uses: clean_recordings
SELECT time_role, data, day(data)::INT AS dia, month(data)::INT AS mes, year(data)::INT AS ano,
    sha256(data::VARCHAR) AS id_data
FROM (SELECT 'start' AS time_role, start_date AS data FROM clean_recordings UNION SELECT 'end', end_date
    FROM clean_recordings)
