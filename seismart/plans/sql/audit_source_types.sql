-- uses: clean_recordings, periods
WITH declared(table_name, column_names, xsd_type) AS (VALUES
    ('recordings', ['starttime', 'endtime'], 'dateTime'),
        ('recordings', ['delta', 'sampling_rate', 'calib'], 'decimal'),
    ('station_registry', ['lat', 'lon', 'alt'], 'decimal'),
        ('station_registry', ['data_inicio_greg', 'data_fim_greg'], 'date'),
    ('station_registry', ['ativa'], 'boolean')
), cells AS (
    SELECT unnest(['starttime', 'endtime', 'delta', 'sampling_rate', 'calib']) AS name,
        unnest([starttime, endtime, delta::VARCHAR, sampling_rate::VARCHAR, calib::VARCHAR]) AS cell,
        unnest([start_ts IS NOT NULL, end_ts IS NOT NULL, isfinite(delta), isfinite(sampling_rate),
            isfinite(calib)]) AS fits
    FROM clean_recordings
    UNION ALL
    SELECT unnest(['lat', 'lon', 'alt', 'data_inicio_greg', 'data_fim_greg', 'ativa']),
        unnest([lat, lon, alt, data_inicio_greg::VARCHAR, data_fim_greg::VARCHAR, ativa]),
        unnest([latitude IS NOT NULL, longitude IS NOT NULL, altitude IS NOT NULL, data_inicio IS NOT NULL,
            data_fim IS NOT NULL,
            ativa IN ('Sim', 'Não')])
    FROM periods
)
SELECT table_name, column_name, xsd_type, count(name) - count(cell) AS null_count,
    count(*) FILTER (cell = '???') AS unknown_count,
    count(*) FILTER (fits) AS valid_count, count(*) FILTER (cell <> '???' AND NOT fits) AS invalid_count
FROM (SELECT *, unnest(column_names) AS column_name FROM declared) LEFT JOIN cells ON name = column_name
GROUP BY ALL
